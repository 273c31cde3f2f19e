"""Byte-span alignment of tokens from two tokenizers, for cross-vocabulary distillation.

Both tokenizers encode the full text, which is split into windows (mostly single words) at shared token boundaries
where the next token starts with a space. Each worker caches the alignment of each pair of id tuples. Alignment needs
no shuffle, and the statistics shuffle only counts and one narrow row per text.
"""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, monotonically_increasing_id

from lendprint.llm.kernels.pre_tokens import character_classes
from lendprint.llm.kernels.token_groups import TokenAligner, count_links
from lendprint.llm.tasks import (
    WorkerState,
    column,
    map_slices,
    to_struct_array,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from lendprint.llm.vocabularies import read_tokenizer
from lendprint.operators.frames import aggregate, with_columns
from lendprint.scratch import materialize
from lendprint.session import MAX_BROADCAST_ROWS

_PAIR_KEY = ["a_id", "b_id"]
_SCORE_AGGREGATES = {
    "n_links": "sum(n)",
    "n_best": "sum(IF(is_best, n, 0))",
    "count_sum": "sum(n * n_docs)",
}
_ALIGNMENT_SCHEMA = """a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, groups string,
    links array<struct<a_id int, b_id int, n bigint>>"""


def align_tokens(
    docs: DataFrame,
    tokenizer_a: str | Path,
    tokenizer_b: str | Path,
    text_col: str = "text",
    cache_size: int = 200_000,
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and group the tokens at shared boundaries.

    Each tokenizer is a byte-level tokenizer JSON file or a SentencePiece ``.model`` file. Special token strings are
    treated as plain text. Adds or overwrites these columns:

    - ``a_ids`` and ``b_ids``: the token ids from each tokenizer.
    - ``a_sizes`` and ``b_sizes``: the number of tokens in each group.
    - ``groups``: the token ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: for each ``(a_id, b_id)``, the number ``n`` of token pairs that share a group.

    All are empty if the text is null or empty, or if either tokenizer does not reproduce its bytes exactly. All rows
    are preserved, including duplicates. Each worker caches up to ``cache_size`` words per tokenizer.
    """
    aligner_args = (
        [read_tokenizer(tokenizer_a), read_tokenizer(tokenizer_b)],
        character_classes(),
        cache_size,
    )
    aligner = WorkerState(docs.sparkSession, TokenAligner, *aligner_args)

    def align_batch(texts: pa.Array) -> pa.Array:
        a, b = aligner.get().align(texts)
        tokens = {
            "a_ids": a.id_lists(),
            "b_ids": b.id_lists(),
            "a_sizes": a.size_lists(),
            "b_sizes": b.size_lists(),
        }
        return to_struct_array(
            {**tokens, "groups": aligner.get().write(a, b), "links": count_links(a, b)}
        )

    return with_struct_fields(
        docs, map_slices(clean_text_column(text_col), align_batch, _ALIGNMENT_SCHEMA)
    )


def link_counts(aligned_df: DataFrame, links_col: str = "links") -> DataFrame:
    """Build the vocabulary mapping table, with one ``(a_id, b_id, n_docs, is_best)`` row per linked id pair.

    ``n_docs`` counts the rows that link the pair, including duplicates. ``is_best`` flags the highest count for each
    ``a_id``, including ties. Each window partition is bounded by the size of the other vocabulary.
    """
    counts = aggregate(
        aligned_df.select(inline(column(links_col))), _PAIR_KEY, {"n_docs": "count(1)"}
    )
    return with_columns(
        counts, {"is_best": "n_docs = max(n_docs) OVER (PARTITION BY a_id)"}
    )


def score_links(
    aligned_df: DataFrame, counts: DataFrame | None = None, links_col: str = "links"
) -> DataFrame:
    """Replace each row's links with frequency scores from ``counts``, which defaults to the input's ``link_counts``.

    ``n_links`` counts the linked token pairs, ``n_best`` counts those flagged ``is_best``, and ``count_sum`` sums their
    ``n_docs``. The scores are 0 for rows without links and overwrite columns of the same name. All rows are preserved.
    The other columns are materialized and shuffled once, so drop wide columns first.
    """
    id_col = unique_column_name(aligned_df, "_row")
    indexed_df = materialize(
        aligned_df.drop(*_SCORE_AGGREGATES).withColumn(
            id_col, monotonically_increasing_id()
        ),
        "aligned_rows",
    )
    counts = materialize(
        link_counts(indexed_df, links_col) if counts is None else counts, "link_counts"
    )
    scores = aggregate(
        _join_link_counts(indexed_df.select(id_col, inline(column(links_col))), counts),
        [id_col],
        _SCORE_AGGREGATES,
    )
    return (
        indexed_df.drop(links_col)
        .join(scores, id_col, "left")
        .drop(id_col)
        .fillna(0, list(_SCORE_AGGREGATES))
    )


def _join_link_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join links to counts, broadcasting hot keys and shuffling only rare ones to avoid skew.

    Fewer than k pairs can each exceed 1/k of the total count, which bounds the broadcast size.
    """
    n_pairs, total = counts.selectExpr("count(1)", "sum(n_docs)").first()
    if n_pairs <= (broadcast_limit := MAX_BROADCAST_ROWS.of(counts.sparkSession)):
        return links.join(broadcast(counts), _PAIR_KEY, "left")
    is_hot_key = col("n_docs") > total // broadcast_limit
    hot_counts = broadcast(counts.filter(is_hot_key))
    rare_links = links.join(hot_counts, _PAIR_KEY, "left_anti").join(
        counts.filter(~is_hot_key), _PAIR_KEY, "left"
    )
    return links.join(hot_counts, _PAIR_KEY).unionByName(rare_links)
