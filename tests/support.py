"""Helpers for building small test tables and comparing actual and expected results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lendprint import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows, schema):
    """Build an Arrow table from dicts (missing keys become null) or tuples in ``schema`` order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        arrow_table(rows, schema),
        ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def at(time_of_day, day="2024-01-01"):
    return datetime.fromisoformat(f"{day} {time_of_day}")


def make_request(event_id, user_id, device, request_time="12:00:00", **fields):
    timestamp = at(request_time) if isinstance(request_time, str) else request_time
    return (
        dict(
            event_id=event_id,
            user_id=user_id,
            device=device,
            updated_at=timestamp,
            archived_at=timestamp,
        )
        | fields
    )


def make_requests_df(spark, rows):
    return make_df(spark, rows, schemas.REQUEST)


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, keyed by config name or ``Limit``."""
    overrides = {
        getattr(setting, "setting", setting): value for setting, value in values.items()
    }
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counted_jobs(spark):
    """Yield a function that returns the number of Spark jobs started so far within the block."""
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its scan nodes."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for n in range(leaves.size())
        if (leaf := leaves.apply(n)).nodeName().startswith("Scan")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def bytes_read(spark, action):
    """Return the file system bytes read during ``action``. Vectored reads are not counted, so they are disabled."""
    get_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = sum(stats.getBytesRead() for stats in get_statistics())
        action()
    return sum(stats.getBytesRead() for stats in get_statistics()) - bytes_before


def assert_same_rows(actual, expected):
    """Assert that rows and column order match, ignoring row order. Doubles must agree to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        differences = {
            name: (got[name], wanted[name])
            for name in got
            if not _values_match(got[name], wanted[name])
        }
        assert not differences, f"row {list(got.values())[:2]}: {differences}"


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
