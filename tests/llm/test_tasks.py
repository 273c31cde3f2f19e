"""Tests for the batching and repartitioning helpers used by the text operators."""

import random

import pyarrow as pa

from lendprint.llm.tasks import SLICE_SIZE, iter_slices, spread, clean_text_column
from tests.llm.support import DOC_SCHEMA
from tests.support import write_parquet


def test_slices_preserve_values_in_order_and_exceed_size_limit_only_for_long_values():
    values = ["x" * 1000] * 3000 + [None, "", "y" * 3 * SLICE_SIZE] + ["z"] * 10
    slices = [
        batch.to_pylist()
        for batch in iter_slices([pa.array(values), pa.array([], pa.string())])
    ]
    assert [value for batch in slices for value in batch] == values
    assert all(
        sum(len(value or "") for value in batch[1:]) <= SLICE_SIZE for batch in slices
    )


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    assert (
        spark.sql("SELECT string(X'61FF62') AS text")
        .select(clean_text_column("text"))
        .first()[0]
        == "a�b"
    )


def test_spread_repartitions_only_large_files(spark, tmp_path):
    rows = [(n, random.Random(n).randbytes(30_000).hex()) for n in range(100)]
    small_df, large_df = (
        spark.read.parquet(write_parquet(tmp_path / f"{n} rows", rows[:n], DOC_SCHEMA))
        for n in (5, 100)
    )
    assert spread(small_df) is small_df
    num_partitions = (
        spread(large_df).selectExpr("spark_partition_id()").distinct().count()
    )
    assert num_partitions > 1 or spark.sparkContext.defaultParallelism == 1
