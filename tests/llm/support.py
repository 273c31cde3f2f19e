"""Small synthetic corpora and helpers for the tests."""

import random

import numpy as np

from tests.support import make_df

DOC_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Tokenizer edge cases: contractions, whitespace runs, non-Latin scripts, special tokens and very long inputs.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Hello, world! It's 2024 and we'll see; they'RE  here\n\n\tnow  ",
    "x's'll 's ''s \n's !'t 'r 'l",
    "naïve café Ünïcödé 中文字符 русский हिन्दी 🙂👩‍👩‍👧 ①²½ \u00a0\u2028\u0085\x1c\x00end",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|>  <|endoftext",
    "newly assigned letters: a\u088fb \U00010940\U00011de0 \U0001e5d0x",
    "a" * 30_001,
    " " * 2_000 + "x" + "ab" * 3_000 + "=-" * 700,
    "the same few words again and again " * 40_000,
]


def documents(spark, texts):
    """Build a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOC_SCHEMA)


def random_words(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(seed, count, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(random_words(seed, count, alphabet))


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, checking all pairs for edges."""
    components = {}
    for start in sorted(nodes):
        frontier = [] if start in components else [start]
        while frontier:
            components.update(dict.fromkeys(frontier, start))
            frontier = [
                node
                for node in nodes
                if node not in components and any(has_edge(node, f) for f in frontier)
            ]
    return components


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )


def reference_runs(words, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` for every repeating run of words, checking each period by brute force."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def uncollapsed_words(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]
