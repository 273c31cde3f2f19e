"""Arrow-backed memoization for byte strings that avoids creating a Python object per entry."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Byte budget per key. A larger mean key size triggers eviction before the cache reaches its capacity.
_MEAN_KEY_BYTES = 64


class BatchMemoizer:
    """Memoizes a batch function from binary keys to binary values, passing each uncached key to ``compute`` once.

    Above ``capacity`` keys, the least used half is evicted. Each call rehashes all cached keys, so use large batches.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], capacity: int):
        self._compute, self._capacity = compute, capacity
        self._keys = self._values = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def values_of(self, keys: pa.Array) -> pa.Array:
        # Put cached keys first so their dictionary indices stay stable and new keys are appended.
        n_cached = len(self._keys)
        dict_encoded = pa.concat_arrays([self._keys, keys]).dictionary_encode()
        self._keys, indices = dict_encoded.dictionary, dict_encoded.indices[n_cached:]
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._keys[n_cached:])]
        )
        values = self._values.take(indices)
        counts = np.bincount(indices.to_numpy(), minlength=len(self._keys))
        counts[:n_cached] += self._uses
        self._uses = counts
        if (
            len(counts) > self._capacity
            or self._keys.nbytes > _MEAN_KEY_BYTES * self._capacity
        ):
            top_k = np.argsort(counts, kind="stable")[::-1][
                : min(self._capacity, len(counts)) // 2
            ]
            self._keys, self._values, self._uses = (
                self._keys.take(top_k),
                self._values.take(top_k),
                counts[top_k],
            )
        return values
