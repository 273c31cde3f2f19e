"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each task and shuffles only the counts. Prediction broadcasts the
log-probability matrix and needs no shuffle.

The posterior only ranks the trained languages, and is near 1 even for a long text in an unknown language. Filtering
therefore also compares the text's per-n-gram likelihood with that of the predicted language's training data.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from lendprint.llm.kernels.ngrams import NgramHasher
from lendprint.llm.tasks import (
    column,
    map_slices,
    slice_bounds,
    to_struct_array,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from lendprint.scratch import materialize, release

UNDETERMINED = "und"
# Size limit for the matrix, which is collected and broadcast: 128 MB, or 256 languages at the default feature count.
MAX_MODEL_CELLS = 1 << 25
# Log-probabilities are quantized to this step so that their sums are exact and independent of how rows are batched.
_WEIGHT_STEP = 2.0**-16
# Tolerance for sampling noise in a text's fit, in standard errors. Overlapping n-grams are strongly correlated.
_CHANCE_ERRORS = 4
# Lower bound on the standard deviation, which is near zero for a language trained on only a few words.
_LEAST_SPREAD = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram log-probabilities for each of the sorted ``languages``.

    For each language, ``unseen_fits`` holds the log-probability of an n-gram absent from all training data.
    ``usual_fits`` and ``fit_spreads`` hold the mean and standard deviation of the leave-one-out log-probabilities of
    the language's own training n-grams.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher
    unseen_fits: np.ndarray
    usual_fits: np.ndarray
    fit_spreads: np.ndarray


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train a model on the full text of every row that has a non-null label and at least one letter in its text.

    Duplicate rows count each time, and other columns are ignored. If no row qualifies, the model has no languages.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    labelled_df = (
        docs.select(column(label_col).cast("string"), clean_text_column(text_col))
        .toDF("label", "text")
        .dropna()
    )
    counts_df = materialize(_count_features(labelled_df, hasher), "ngram_counts")
    n_texts = dict(
        counts_df.filter("feature = 0")
        .select("label", "n")
        .take(MAX_MODEL_CELLS // hasher.n_features + 1)
    )
    _check_model_size(len(n_texts), hasher)
    languages = sorted(n_texts)
    label_index = array_position(lit(languages).cast("array<string>"), col("label")) - 1
    sparse_counts = (
        counts_df.filter("feature > 0")
        .select(label_index.cast("int"), "feature", "n")
        .toArrow()
    )
    release(counts_df)

    # Exclude features never seen in training, or they would favour the language with the least text.
    rows, features, n = (values.to_numpy() for values in sparse_counts.columns)
    seen_features, cols = np.unique(features, return_inverse=True)
    smoothed = np.full((len(languages), len(seen_features)), float(smoothing))
    smoothed[rows, cols] += n
    weights = np.zeros((len(languages), hasher.n_features), np.float32)
    weights[:, seen_features] = (
        np.round(np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / _WEIGHT_STEP)
        * _WEIGHT_STEP
    )
    priors = np.array([n_texts[language] for language in languages]) / max(
        sum(n_texts.values()), 1
    )
    return LanguageModel(
        tuple(languages),
        np.log(priors),
        weights,
        hasher,
        *_compute_fit_stats(smoothed, rows, n, smoothing),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    with_misfit: bool = False,
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the full text, and ``score``, its posterior probability.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. All rows are kept, and existing output columns are overwritten.

    ``with_misfit`` adds ``misfit``: the number of standard deviations (``fit_spreads``) by which the text's mean
    log-probability falls below the language's training mean, less a length-dependent tolerance for sampling noise. It
    is about 0 for typical text, and null for ``und``.
    """
    return with_struct_fields(docs, _prediction(docs, model, text_col, with_misfit))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.5,
    languages: list[str] | None = None,
    max_misfit: float = 1.5,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    By default, any trained language is accepted. Texts whose ``misfit`` exceeds ``max_misfit``, such as other scripts,
    encoded data and junk, are dropped. If the model has no languages and ``languages`` is not set, every text that
    contains a letter is kept.
    """
    if not model.languages and languages is None:
        return docs.filter(clean_text_column(text_col).rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "_prediction")
    predicted = col(temp_col)["lang_pred"]
    score = col(temp_col)["score"]
    is_allowed = (
        predicted != UNDETERMINED if languages is None else predicted.isin(languages)
    )
    meets_thresholds = (score >= min_score) & coalesce(
        col(temp_col)["misfit"] <= max_misfit, lit(True)
    )
    return (
        docs.withColumn(temp_col, _prediction(docs, model, text_col, with_misfit=True))
        .filter(is_allowed & meets_thresholds)
        .drop(temp_col)
    )


def _compute_fit_stats(
    smoothed: np.ndarray, rows: np.ndarray, n: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Compute ``unseen_fits``, ``usual_fits`` and ``fit_spreads`` from the row index and count of each nonzero cell."""
    totals = smoothed.sum(axis=1)
    frequencies = n / np.bincount(rows, n)[rows]
    held_out_log_probs = np.log((n - 1 + smoothing) / (totals[rows] - 1))
    means = np.bincount(rows, frequencies * held_out_log_probs)
    stddevs = np.sqrt(
        np.bincount(rows, frequencies * (held_out_log_probs - means[rows]) ** 2)
    )
    return np.log(smoothing / totals), means, np.maximum(stddevs, _LEAST_SPREAD)


def _check_model_size(n_languages: int, hasher: NgramHasher) -> None:
    if n_languages * hasher.n_features > MAX_MODEL_CELLS:
        raise ValueError(
            f"Too many labels for {hasher.n_features} features: clean the labels or lower bucket_bits"
        )


def _count_features(labelled_df: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Return ``(label, feature, n)`` for each observed feature. Feature 0 is never scored and holds the text count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(hasher.n_features, np.int64))
        n_texts = defaultdict(int)
        for batch_slice in (
            batch[bounds] for batch in batches for bounds in slice_bounds(batch["text"])
        ):
            texts_by_label = defaultdict(list)
            for label, text in zip(
                batch_slice["label"].to_pylist(), batch_slice["text"].to_pylist()
            ):
                if _has_letter(text):
                    texts_by_label[label].append(text)
            _check_model_size(len(counts.keys() | texts_by_label.keys()), hasher)
            for label, texts in texts_by_label.items():
                hasher.add_counts(counts[label], texts)
                n_texts[label] += len(texts)
        for label, label_counts in counts.items():
            label_counts[0] = n_texts[label]
            seen_features = np.flatnonzero(label_counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(seen_features)),
                    "feature": seen_features,
                    "n": label_counts[seen_features],
                }
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "label string, feature int, n bigint"
    )
    return partial_counts_df.groupBy("label", "feature").agg(F.sum("n").alias("n"))


def _prediction(
    docs: DataFrame, model: LanguageModel, text_col: str, with_misfit: bool
) -> Column:
    # Two extra weight rows count a text's total n-grams and those never seen in training.
    is_ngram = np.arange(model.hasher.n_features) > 0
    indicator_rows = (
        [is_ngram, is_ngram & ~model.log_probabilities.any(axis=0)]
        if with_misfit
        else []
    )
    weights = docs.sparkSession.sparkContext.broadcast(
        np.vstack([model.log_probabilities, *indicator_rows])
    )
    model, labels = replace(model, log_probabilities=None), [
        *model.languages,
        UNDETERMINED,
    ]

    def predict(values: pa.Array) -> pa.Array:
        texts = values.to_pylist()
        n_languages = len(model.languages)
        best = np.full(len(texts), n_languages)
        score = np.zeros(len(texts))
        misfit = np.zeros(len(texts))
        if n_languages:
            valid_rows = [row for row, text in enumerate(texts) if _has_letter(text)]
            weight_sums = model.hasher.scores(
                weights.value, [texts[row] for row in valid_rows]
            )
            log_joint = weight_sums[:, :n_languages] + model.log_priors
            best[valid_rows] = log_joint.argmax(axis=1)
            score[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            if with_misfit:
                misfit[valid_rows] = _compute_misfit(
                    model, weight_sums, best[valid_rows]
                )
        fields = {"lang_pred": pa.array(labels).take(best), "score": pa.array(score)}
        return to_struct_array(
            fields
            | (
                {"misfit": pa.array(misfit, mask=best == n_languages)}
                if with_misfit
                else {}
            )
        )

    return map_slices(
        clean_text_column(text_col),
        predict,
        "lang_pred string, score double" + ", misfit double" * with_misfit,
    )


def _compute_misfit(
    model: LanguageModel, weight_sums: np.ndarray, best: np.ndarray
) -> np.ndarray:
    n_ngrams = weight_sums[:, -2]
    n_unseen = weight_sums[:, -1]
    mean_log_probs = (
        weight_sums[np.arange(len(weight_sums)), best]
        + n_unseen * model.unseen_fits[best]
    ) / n_ngrams
    return np.maximum(
        (model.usual_fits[best] - mean_log_probs) / model.fit_spreads[best]
        - _CHANCE_ERRORS / np.sqrt(n_ngrams),
        0,
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
