"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination, PII removal, tokenization.

Each stage's output is materialized to shared storage and read back by the next, so losing an executor only reruns tasks
of the current stage. All stages except the last preserve their input columns. Handling of null, empty and very long
texts, duplicate rows and empty tables is delegated to the underlying operators.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from lendprint.llm.decontamination import Benchmark, decontaminate
from lendprint.llm.language import filter_by_language, train_language_model
from lendprint.llm.pseudonyms import pseudonymize
from lendprint.llm.queries import IS_HELD_OUT, encode_with_digests, get_pseudonym_key
from lendprint.llm.simhash import drop_near_duplicates
from lendprint.llm.tasks import spread, unique_column_name
from lendprint.scratch import materialize_result, release
from lendprint.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the labelled documents.

    A match needs at least even odds against the other languages and a score comparable to that language's own texts.
    """
    return filter_by_language(
        docs, train_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return decontaminate(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, adjusting ``n_chars`` when a replaced date changes the text length. Null texts stay null."""
    pii_col = unique_column_name(docs, "_pii")
    length_col = unique_column_name(docs, "_length")
    result = pseudonymize(
        docs.withColumn(length_col, length("text")),
        get_pseudonym_key(spark),
        output_col=pii_col,
    )
    if "n_chars" in docs.columns:
        length_delta = coalesce(length("text") - col(length_col), lit(0))
        result = result.withColumn("n_chars", col("n_chars") + length_delta)
    return result.drop(pii_col, length_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for a null text), with digests of the ids and of the decoded bytes."""
    return encode_with_digests(spark, docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. At most two stage outputs are materialized at a time."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        result = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        release(docs)
        docs = result
    return docs
