"""Apply a NumPy kernel to a large number of small groups."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from lendprint.functions.sql import to_ddl
from lendprint.operators.frames import aggregate
from lendprint.session import shuffle_partitions


def reduce_groups(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    kernel: Callable[[np.ndarray], tuple],
    result_schema: Mapping[str, str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key with the output of ``kernel`` for that group and the aggregates in ``extra_aggs``.

    The caller must ensure that every group is small. Each group is packed into one array, so an Arrow batch holds
    thousands of groups, whereas ``applyInPandas`` would send one batch per group.
    """
    return reduce_group_batches(
        df,
        key,
        columns,
        lambda groups: [*map(kernel, groups)],
        result_schema,
        extra_aggs,
    )


def reduce_group_batches(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    kernel: Callable[[Sequence[np.ndarray]], list[tuple]],
    result_schema: Mapping[str, str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``reduce_groups``, but ``kernel`` processes all groups in an Arrow batch in one call."""
    extra_aggs = extra_aggs or {}
    num_columns = len(columns)
    result_columns = list(result_schema)

    @pandas_udf(to_ddl(result_schema))
    def run_kernel(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            kernel([group.reshape(-1, num_columns) for group in groups]),
            columns=result_columns,
        )

    # An explicit partition count keeps the UDF parallel even when the input is too small for Spark to distribute.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    packed = aggregate(
        repartitioned,
        [key],
        {**extra_aggs, "_rows": f"flatten(collect_list(array({', '.join(columns)})))"},
    )
    return packed.withColumn("_result", run_kernel("_rows")).selectExpr(
        key, *extra_aggs, "_result.*"
    )
