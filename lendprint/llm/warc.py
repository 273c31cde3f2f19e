"""Write pages to WARC files, and scan WARC files for their records and byte offsets."""

import gzip
import re
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendprint.llm.kernels.stored_records import RECORD_END, BufferedFile, scan_range
from lendprint.llm.tasks import column, map_slices, clean_text_column
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize, scratch_path, scratch_scope
from lendprint.sources.files import exists, hadoop_path, list_names, rename

# Number of on-disk bytes scanned per task.
RANGE_BYTES = 1 << 26

_FILE_SCHEMA = pa.schema(
    {"replica": pa.string(), "file": pa.string(), "size": pa.int64()}
)
_RECORD_FIELDS = {
    "start": "int64",
    "length": "int64",
    "digest": "binary",
    "readable": "bool",
    "target_uri": "string",
}
_SCAN_SCHEMA = pa.schema(
    [*_FILE_SCHEMA, ("range_start", pa.int64()), *_RECORD_FIELDS.items()]
)
_RECORDS_PER_BATCH = 10_000
# Matches the checksum sidecar that Hadoop creates for each file it writes to local disk.
_CRC_FILE_PATTERN = re.compile(r"\..*\.crc")

_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d\r\n\r\n"
)


def build_warc_records(
    pages: DataFrame,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add or replace ``record``, the page as a WARC resource record with an ID derived from the page ID and URL.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Line breaks in URLs are percent-encoded.
    Duplicate rows produce identical records with the same ID.
    """
    url = coalesce(column(url_col).cast("string"), lit("about:blank"))
    uri = regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    digest = md5(concat_ws(" ", column(id_col).cast("string"), url))
    record_id = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    timestamp = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = clean_text_column(html_col)
    header = format_string(
        _HEADER_TEMPLATE, record_id, lit(timestamp), uri, octet_length(payload)
    )
    return pages.withColumn("record", concat(header, payload))


def compress_records(records: DataFrame) -> DataFrame:
    """Compress each ``record`` into its own gzip member, so it can be read, validated and repaired independently."""

    def to_gzip_member(record: bytes) -> bytes:
        compressed = gzip.compress(record + RECORD_END, compresslevel=1, mtime=0)
        return (
            compressed
            if compressed.endswith(b"\0")
            else compressed + gzip.compress(b"", mtime=0)
        )

    def compress(values: pa.Array) -> pa.Array:
        return pa.array(map(to_gzip_member, values.to_pylist()), pa.binary())

    return records.withColumn(
        "record", map_slices(col("record").cast("binary"), compress, "binary")
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    records_per_file: int = 50_000,
    compress: bool = True,
) -> None:
    """Write the ``record`` column to numbered WARC files in a new directory, in partition order.

    Raises ``FileExistsError`` if ``output_dir`` exists. Compressed files have one gzip member per record.
    """
    if compress:
        write_members(
            compress_records(records.select("record")), output_dir, records_per_file
        )
    else:
        _write_files(
            records.select("record"),
            output_dir,
            ".warc",
            RECORD_END.decode(),
            records_per_file,
        )


def write_members(
    members: DataFrame, output_dir: str, records_per_file: int = 50_000
) -> None:
    """Like ``write_warc``, but for records already compressed by ``compress_records``."""
    # Spark's text writer always appends a separator, so strip the last byte and write it as the separator. It is the
    # high byte of the record length and is always zero, since records of 16 MB or more end with an empty member.
    trimmed = members.selectExpr(
        "CAST(substring(record, 1, length(record) - 1) AS string) AS record"
    )
    _write_files(trimmed, output_dir, ".warc.gz", "\0", records_per_file)


def scan_records(
    spark: SparkSession, replicas: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``(replica, file, size, start, length, digest, readable, target_uri)`` for each record in ``replicas``.

    ``file`` is relative to the replica directory and ``size`` is the file size in bytes. Offsets and SHA-256 digests
    refer to the on-disk bytes, which a file's records cover without gaps or overlaps. In a ``.gz`` file each gzip
    member is a record, so a single-stream file is one record; bytes between valid members are not ``readable``. In
    other files a record extends to the next record marker, so a payload containing the marker counts as two records.

    Large files are scanned in parallel byte ranges, even when compressed. Files are listed and opened through Arrow,
    because Spark's readers skip empty and hidden files and decompress the rest automatically.
    """
    roots = {
        replica: _to_arrow_uri(spark, directory)
        for replica, directory in replicas.items()
    }
    files = pa.Table.from_pylist(
        [file for replica in roots for file in _list_files(replica, roots[replica])],
        _FILE_SCHEMA,
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, root = fs.FileSystem.from_uri(roots[split["replica"]])
            with file_system.open_input_file(f"{root}/{split['file']}") as stream:
                end = min(split["range_start"] + range_bytes, split["size"])
                scanned_records = scan_range(
                    BufferedFile(stream), split["file"], split["range_start"], end
                )
                for records in batched(scanned_records, _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [split | record for record in records], _SCAN_SCHEMA
                    )

    range_starts = {
        "range_start": f"explode(sequence(0L, greatest(size - 1, 0), {range_bytes}L))"
    }
    n_tasks = max(
        sum(files["size"].to_pylist()) // RANGE_BYTES,
        2 * spark.sparkContext.defaultParallelism,
    )
    splits = with_columns(spark.createDataFrame(files), range_starts).repartition(
        n_tasks
    )
    return _drop_overlapping_records(
        materialize(
            splits.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA)), "record_digests"
        )
    )


def _write_files(
    df: DataFrame,
    output_dir: str,
    extension: str,
    terminator: str,
    records_per_file: int,
) -> None:
    spark = df.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(output_dir)
    with scratch_scope(spark):
        staging_dir = scratch_path(spark, "parts", parent=output_dir)
        df.write.options(lineSep=terminator, maxRecordsPerFile=records_per_file).format(
            "text"
        ).save(staging_dir)
        parts = [
            f"{staging_dir}/{name}"
            for name in list_names(spark, staging_dir)
            if name.startswith("part-")
        ]
        # Spark writes a file for the first partition even when it is empty.
        file_system, first_part = hadoop_path(spark, parts[0])
        for index, part in enumerate(
            parts if file_system.getFileStatus(first_part).getLen() else parts[1:]
        ):
            rename(spark, part, f"{output_dir}/{index:06}{extension}")


def _to_arrow_uri(spark: SparkSession, directory: str) -> str:
    file_system, path = hadoop_path(spark, directory)
    return re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def _list_files(replica: str, uri: str) -> Iterator[dict]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for entry in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
        if entry.is_file and not _CRC_FILE_PATTERN.fullmatch(entry.base_name):
            yield {
                "replica": replica,
                "file": entry.path.removeprefix(root).lstrip("/"),
                "size": entry.size,
            }


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop records already covered by an earlier range.

    These occur when a range starts at a gzip file embedded verbatim in a payload.
    """
    range_keys = ["replica", "file", "range_start"]
    ranges = aggregate(
        records, range_keys, {"first": "min(start)", "reach": "max(start + length)"}
    )
    preceding_window = "PARTITION BY replica, file ORDER BY range_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    overlaps = project(
        ranges,
        [*range_keys, "first"],
        {"covered": f"max(reach) OVER ({preceding_window})"},
    ).where("first < covered")
    overlaps = materialize(overlaps, "overlaps")
    non_overlapping = (
        records.join(overlaps, range_keys, "left").where("start >= nvl(covered, 0)")
        if overlaps.count()
        else records
    )
    return project(non_overlapping, [*_FILE_SCHEMA.names, *_RECORD_FIELDS])
