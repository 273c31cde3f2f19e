"""Byte-pair encoding (BPE) in time linear in the pre-token length, using about 20 bytes of memory per input byte."""

from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lendprint.llm.kernels.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from lendprint.llm.kernels.pre_tokens import (
    BYTE_LEVEL_PATTERN,
    PreTokens,
    GenerationalCache,
    split_byte_level,
)

# Log2 of the bits per bitmap word. Three levels cover 262,144 ranks with a single top-level word.
_WORD_SHIFT = 6
_WORD_MASK = (1 << _WORD_SHIFT) - 1
# Target number of pre-token bytes per pass through the queue. A longer pre-token is never split.
_BATCH_BYTES = 1 << 16
# Buckets up to this size sort faster as a Python list than in place with NumPy.
_SHORT_BUCKET = 16


class RankQueue:
    """Bucket priority queue of positions keyed by merge rank. A three-level bitmap tracks the non-empty buckets."""

    def __init__(self, n_ranks: int):
        self._buckets: list[array | None] = [None] * n_ranks
        self._leaves = [0] * ((n_ranks >> _WORD_SHIFT) + 1)
        self._branches = [0] * ((n_ranks >> 2 * _WORD_SHIFT) + 1)
        self._top = 0

    def bucket(self, rank: int) -> array:
        """Get or create the bucket for ``rank``. The caller must add at least one position to it."""
        if self._buckets[rank] is None:
            self._buckets[rank], leaf = array("i"), rank >> _WORD_SHIFT
            self._leaves[leaf] |= 1 << (rank & _WORD_MASK)
            self._branches[leaf >> _WORD_SHIFT] |= 1 << (leaf & _WORD_MASK)
            self._top |= 1 << (leaf >> _WORD_SHIFT)
        return self._buckets[rank]

    def push(self, rank: int, position: int) -> None:
        (self._buckets[rank] or self.bucket(rank)).append(position)

    def drain(self) -> Iterator[tuple[int, array]]:
        """Yield the lowest rank and its bucket, sorted to pop the leftmost position first, until the queue is empty.

        The caller may push to any bucket it has not started consuming. An unfinished bucket is yielded again later.
        """
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        in_progress = set()
        while top_bits := self._top:
            branch = (top_bits & -top_bits).bit_length() - 1
            branch_bits = branches[branch]
            leaf = branch << _WORD_SHIFT | (branch_bits & -branch_bits).bit_length() - 1
            leaf_bits = leaves[leaf]
            rank = leaf << _WORD_SHIFT | (leaf_bits & -leaf_bits).bit_length() - 1
            bucket = buckets[rank]
            if rank in in_progress:
                in_progress.remove(rank)
            elif len(bucket) > _SHORT_BUCKET:
                np.asarray(bucket)[::-1].sort()
            elif len(bucket) > 1:
                bucket[:] = array("i", sorted(bucket, reverse=True))
            yield rank, bucket
            if bucket:
                in_progress.add(rank)
                continue
            buckets[rank] = None
            leaves[leaf] ^= leaf_bits & -leaf_bits
            if not leaves[leaf]:
                branches[branch] ^= branch_bits & -branch_bits
                if not branches[branch]:
                    self._top ^= top_bits & -top_bits


class BpeMerger:
    """Converts pre-tokens to token ids by merging adjacent pairs, lowest rank then leftmost, until no merge applies.

    Pre-tokens are concatenated and share one queue, so the bitmap is searched once for all merges of a rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._no_rank = max(ranks.values()) + 1
        self._step_type = "B" if max(map(len, ranks)) < 256 else "I"
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = np.full((256, 256), self._no_rank, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self._byte_pair_ranks[token[0], token[1]] = rank

    def packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Return each pre-token's ids as packed int32 bytes. Pre-tokens already in the vocabulary skip merging."""
        to_merge = [
            pre_token for pre_token in pre_tokens if pre_token not in self._ranks
        ]
        starts = lengths_to_offsets(list(map(len, to_merge)))[:-1]
        batch_offsets = [
            *np.flatnonzero(np.diff(starts // _BATCH_BYTES, prepend=-1)),
            len(to_merge),
        ]
        merged = (
            ids
            for start, end in pairwise(batch_offsets)
            for ids in self._merge(to_merge[start:end])
        )
        return [
            next(merged) if rank is None else np.int32(rank).tobytes()
            for rank in map(self._ranks.get, pre_tokens)
        ]

    def _merge(self, pre_tokens: list[bytes]) -> list[bytes]:
        data = b"".join(pre_tokens)
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        codes = np.frombuffer(data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ids = self._byte_ranks[codes]
        pair_ranks = self._byte_pair_ranks[codes, np.roll(codes, -1)]
        pair_ranks[is_boundary[1:]] = self._no_rank
        self._join_parts(
            data,
            is_boundary.data,
            ids.data,
            pair_ranks.data,
            self._queue_of(pair_ranks),
        )
        starts = np.flatnonzero(ids != self._no_rank)
        return to_binary_array(
            ids[starts].view(np.uint8), np.searchsorted(starts, offsets) * ids.itemsize
        ).to_pylist()

    def _queue_of(self, pair_ranks: np.ndarray) -> RankQueue:
        queue = RankQueue(self._no_rank)
        for offset in range(0, len(pair_ranks), _BATCH_BYTES):
            positions = offset + np.flatnonzero(
                pair_ranks[offset : offset + _BATCH_BYTES] != self._no_rank
            )
            entries = np.sort(pair_ranks[positions].astype(np.int64) << 32 | positions)
            ranks = entries >> 32
            positions = entries.astype(np.int32)
            rank_starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, (start, end) in zip(
                ranks[rank_starts].tolist(), pairwise([*rank_starts, len(positions)])
            ):
                queue.bucket(rank).frombytes(positions[start:end].tobytes())
        return queue

    def _join_parts(
        self,
        data: bytes,
        is_boundary: memoryview,
        ids: memoryview,
        pair_ranks: memoryview,
        queue: RankQueue,
    ) -> None:
        """Apply all merges in place, leaving a valid rank in ``ids`` only at the start of each token.

        Tokens form an implicit doubly linked list: each token's length is stored at its first and last byte, which
        allows traversal in both directions. Each merge enqueues the two pairs it creates, and stale queue entries
        are skipped when popped.
        """
        get_rank = self._ranks.get
        no_rank = self._no_rank
        push = queue.push
        lengths = array(self._step_type, [1]) * len(data)
        for rank, bucket in queue.drain():
            while bucket:
                start = bucket.pop()
                if pair_ranks[start] != rank:
                    continue
                mid = start + lengths[start]
                end = mid + lengths[mid]
                lengths[start] = lengths[end - 1] = end - start
                ids[start] = rank
                left = right = ids[mid] = pair_ranks[mid] = no_rank
                if (
                    not is_boundary[end]
                    and (right := get_rank(data[start : end + lengths[end]], no_rank))
                    != no_rank
                ):
                    push(right, start)
                pair_ranks[start] = right
                if not is_boundary[start]:
                    prev_start = start - lengths[start - 1]
                    left = pair_ranks[prev_start] = get_rank(
                        data[prev_start:end], no_rank
                    )
                    if left != no_rank:
                        push(left, prev_start)
                if left < rank or right < rank:
                    break


class BpeCodec:
    """Encodes and decodes batches of a column. Each distinct pre-token in a batch is looked up or merged once."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str,
        char_classes: np.ndarray,
        cache_size: int,
    ):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )
        self._pattern = pattern
        self._classes = char_classes
        self._packed_ids = GenerationalCache(BpeMerger(ranks).packed_ids, cache_size)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = self._split(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        packed = pa.array(
            self._packed_ids.values_of(dict_encoded.dictionary), pa.binary()
        )
        data, offsets = flatten_bytes(packed.take(dict_encoded.indices))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            offsets[pre_tokens.offsets] // ids.itemsize, ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, offsets = flatten_bytes(tokens)
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            np.searchsorted(list_offsets, pc.indices_nonzero(tokens.is_null()), "right")
            - 1
        ] = False
        return pc.if_else(is_valid, to_binary_array(data, offsets[list_offsets]), None)

    def _split(self, texts: pa.Array) -> PreTokens:
        if self._pattern == BYTE_LEVEL_PATTERN:
            return split_byte_level(texts, self._classes)
        find_matches = regex.compile(self._pattern).finditer
        return PreTokens.of(
            [[match[0] for match in find_matches(text)] for text in texts.to_pylist()]
        )
