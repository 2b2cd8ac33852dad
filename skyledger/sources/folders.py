"""Read and write directories of text files as ``(file_name, modified_at, content)`` DataFrames.

Raw batches, processed CSV files and run logs all arrive as many fairly small files, each of which
is accepted or rejected as a whole. Jobs consume this schema whether the source is a directory or
an archive table that stores a directory as Parquet. Files read from a directory also have ``size``
(in bytes) and ``path`` columns.

``content`` is null for unreadable files, so jobs can report them and continue. A file is unreadable
if it is not valid UTF-8 (its bytes are kept in ``raw_bytes``), exceeds Spark's 2 GB limit for a
single value, or has a name starting with an underscore or a dot, which Spark treats as hidden.
``split_files`` reads very large files from their path in chunks, so record files can be any size.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json import allow_duplicate_keys
from skyledger.functions.times import to_epoch_micros, from_epoch_micros
from skyledger.schemas import FILE, SOURCE_METADATA
from skyledger.session import shuffle_partitions
from skyledger.sources import filesystem
from skyledger.sources.pieces import RecordFormat, read_in_chunks
from skyledger.sources.scratch import scratch_path
from skyledger.sources.tables import read_table
from skyledger.sources.versioned import empty_dataframe

# Roughly a few thousand readings, which take several seconds to parse.
LARGE_FILE_BYTES = 4 << 20
# A task needs about ten times this much memory to hold a file and its parsed records.
HUGE_FILE_BYTES = 32 << 20
MAX_FILE_BYTES = 2_000_000_000

# Maximum bytes and files per task when reading a directory.
_TASK_BYTES, _TASK_FILES = 128 << 20, 1000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_INVALID_UTF8 = b"\xff"
# Names that Spark would treat as hidden, or that could allow path traversal, are stored
# percent-encoded with a prefix.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*(?<!_)")
_ENCODED_NAME_PREFIX = "~~"
# If a stored name is too long, it is replaced by a hash and the original is saved in this subdirectory.
_LONG_NAMES = f"{_ENCODED_NAME_PREFIX}names"
_MAX_NAME_BYTES = 240
_HIDDEN_PREFIXES = ("_", ".")
_HADOOP_METADATA_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


def _decode_file_name(stored: Column) -> Column:
    decoded = F.try_url_decode(F.substr(stored, F.lit(len(_ENCODED_NAME_PREFIX) + 1)))
    return F.coalesce(F.when(stored.startswith(_ENCODED_NAME_PREFIX), decoded), stored)


def _qualified_file_path(spark: SparkSession, folder: str, stored: Column) -> Column:
    return F.concat(F.lit(f"{filesystem.qualify_path(spark, folder)}/"), stored)


def _to_file_rows(binary_files: DataFrame, folder: str) -> DataFrame:
    # Take the name from the file metadata so that filters on it prune files without opening them.
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return binary_files.filter(F.col("_metadata.file_size") <= MAX_FILE_BYTES).select(
        _decode_file_name(name).alias("file_name"),
        from_epoch_micros(F.unix_micros("modificationTime")).alias("modified_at"),
        text.alias("content"),
        F.col("_metadata.file_size").alias("size"),
        _qualified_file_path(binary_files.sparkSession, folder, name).alias("path"),
        F.when(text.isNull(), F.col("content")).alias("raw_bytes"),
    )


def with_raw_bytes(files: DataFrame) -> DataFrame:
    """Add a null ``raw_bytes`` column if it is missing, as it is in archive tables."""
    return (
        files
        if "raw_bytes" in files.columns
        else files.withColumn("raw_bytes", F.lit(None).cast("binary"))
    )


def _with_long_names(files: DataFrame, folder: str) -> DataFrame:
    spark = files.sparkSession
    path = f"{folder}/{_LONG_NAMES}"
    if not filesystem.exists(spark, path):
        return files
    long_names = _to_file_rows(spark.read.format("binaryFile").load(path), path)
    joined = files.join(
        long_names.selectExpr("file_name", "content AS long_name"), "file_name", "left"
    )
    return joined.withColumn("file_name", F.coalesce("long_name", "file_name")).drop(
        "long_name"
    )


def _list_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[filesystem.FileInfo]:
    listed = filesystem.list_files(spark, folder)
    return (
        file
        for file in listed
        if fnmatchcase(file.name, pattern)
        and not _HADOOP_METADATA_PATTERN.fullmatch(file.name)
    )


def _is_skipped_by_reader(file: filesystem.FileInfo) -> bool:
    return not 0 < file.size <= MAX_FILE_BYTES or file.name.startswith(_HIDDEN_PREFIXES)


def _build_unread_file_rows(
    spark: SparkSession, folder: str, listed: Iterable[filesystem.FileInfo]
) -> DataFrame:
    files = [file._asdict() for file in listed]
    if not files:
        return with_raw_bytes(
            empty_dataframe(spark, FILE).withColumns(
                {"size": F.lit(0), "path": F.lit("")}
            )
        )
    df = spark.createDataFrame(pa.Table.from_pylist(files)).select(
        _decode_file_name(F.col("name")).alias("file_name"),
        from_epoch_micros(F.col("modified") * 1000).alias("modified_at"),
        F.when(F.col("size") == 0, "").alias("content"),
        "size",
        F.when(
            ~F.substring("name", 1, 1).isin(*_HIDDEN_PREFIXES),
            _qualified_file_path(spark, folder, F.col("name")),
        ).alias("path"),
    )
    return with_raw_bytes(df)


def read_unstreamed_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Return the empty and oversized files that ``stream_folder`` skips. Hidden files are ignored as in-progress writes."""
    visible_files = (
        file
        for file in _list_matching_files(spark, folder, pattern)
        if not file.name.startswith(_HIDDEN_PREFIXES)
    )
    return _with_long_names(
        _build_unread_file_rows(
            spark, folder, filter(_is_skipped_by_reader, visible_files)
        ),
        folder,
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return one row per matching top-level file, including empty and unreadable files."""
    allow_duplicate_keys(spark)
    file_count, max_size, skipped_files = 0, 0, []
    for file in _list_matching_files(spark, folder, pattern):
        if _is_skipped_by_reader(file):
            skipped_files.append(file)
        else:
            file_count = file_count + 1
            max_size = max(max_size, file.size)
    # Spark packs about 32 files into a task, however small they are. Coalesce further within the per-task limits.
    num_partitions = max(
        file_count * max_size // _TASK_BYTES,
        file_count // _TASK_FILES,
        2 * shuffle_partitions(spark),
    )
    binary_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    files = (
        _to_file_rows(binary_files, folder)
        .coalesce(num_partitions)
        .unionByName(_build_unread_file_rows(spark, folder, skipped_files))
    )
    return _with_long_names(files, folder)


def stream_folder(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a directory's non-empty files as they arrive, regardless of modification time."""
    allow_duplicate_keys(spark)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter=pattern, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_long_names(_to_file_rows(reader.load(folder), folder), folder)


def select_file(files: DataFrame, name: str | None = None) -> DataFrame:
    """Select the named file, or by default the most recently modified, without opening other files."""
    if name is None:
        name = files.agg(
            F.max_by("file_name", F.struct("modified_at", "file_name"))
        ).first()[0]
    elif files.filter(F.col("file_name") == name).isEmpty():
        raise FileNotFoundError(name)
    return files.filter(F.col("file_name") == name)


def split_files(
    files: DataFrame,
    record_format: RecordFormat,
    parse_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split files into records with ``source_file`` and ``source_pos``, giving the same result at any file size.

    ``parse_records`` receives ``file_name``, ``content`` and ``first_pos``, the position of the first record.
    Records from small files are not shuffled, records from large files are repartitioned across all tasks,
    and huge files in a directory are read in parallel chunks.
    """
    size = F.col("size") if "size" in files.columns else F.octet_length("content")

    def parse_whole_files(df: DataFrame) -> DataFrame:
        return parse_records(
            df.select("file_name", F.lit(0).alias("first_pos"), "content")
        )

    large_files = files.filter(size > LARGE_FILE_BYTES)
    if large_files.isEmpty():
        return parse_whole_files(files)
    records = parse_whole_files(
        files.filter(~(size > LARGE_FILE_BYTES).eqNullSafe(True))
    )
    if "path" in files.columns:
        is_huge = (size > HUGE_FILE_BYTES) & F.isnotnull("path")
        huge_files = large_files.filter(is_huge)
        large_files = large_files.filter(~is_huge)
        if not huge_files.isEmpty():
            records = records.union(
                parse_records(
                    read_in_chunks(
                        huge_files, record_format, LARGE_FILE_BYTES, MAX_FILE_BYTES
                    )
                )
            )
    return records.union(
        parse_whole_files(large_files).repartition(
            shuffle_partitions(files.sparkSession), *SOURCE_METADATA.names
        )
    )


def _write_file(folder: str, name: str, content: bytes, modified_micros: int) -> None:
    stored = (
        name
        if _SAFE_NAME_PATTERN.fullmatch(name)
        else _ENCODED_NAME_PREFIX + quote(name, safe="").replace("_", "%5F")
    )
    if len(stored) > _MAX_NAME_BYTES:
        stored = hashlib.sha256(name.encode()).hexdigest()
        _write_bytes(folder, f"{_LONG_NAMES}/{stored}", name.encode(), modified_micros)
    _write_bytes(folder, stored, content, modified_micros)


def _write_bytes(
    folder: str, stored: str, content: bytes, modified_micros: int
) -> None:
    if folder.startswith("file:"):
        path = os.path.join(folder.removeprefix("file:"), stored)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        # Truncate after writing, not on open, so a retried task never exposes a truncated file to readers.
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.write(content)
            file.truncate()
        os.utime(path, ns=(modified_micros * 1000,) * 2)
    else:
        fs, path = filesystem.resolve_arrow_path(folder)
        with fs.open_output_stream(f"{path}/{stored}", compression=None) as file:
            file.write(content)


def write_folder(files: DataFrame, folder: str) -> int:
    """Write each row as a file in the directory, in parallel, and return the file count.

    Modification times are restored on mounted file systems; object stores set their own.
    """
    spark = files.sparkSession
    filesystem.make_folder(spark, folder)
    target_dir = filesystem.qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, modified in zip(*batch.columns):
                _write_file(target_dir, name.as_py(), content.as_py(), modified.as_py())
            yield batch.select(["file_name"])

    content = F.coalesce(F.col("content").cast("binary"), F.lit(_INVALID_UTF8))
    df = files.select(
        "file_name",
        content.alias("content"),
        to_epoch_micros("modified_at").alias("modified"),
    )
    return df.mapInArrow(write_partition, "file_name string").count()


def restore_files(archived_files: DataFrame) -> DataFrame:
    """Write archived files to a scratch directory and read them back."""
    folder = scratch_path(archived_files.sparkSession, "files")
    write_folder(archived_files, folder)
    return read_folder(archived_files.sparkSession, folder)


def restore_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run ``restore_files`` on an entire archive table in the data directory."""
    return restore_files(read_table(spark, data_dir, name))
