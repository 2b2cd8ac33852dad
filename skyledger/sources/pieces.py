"""Read very large files in chunks so that no task holds a whole file in memory.

One task streams through the file and records the byte offsets at which it can be split. The byte
ranges between them are then read in parallel. Adding a short prefix and suffix, such as brackets or a
header line, makes each range a valid file in the same format, which the regular parser can read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from skyledger.schemas import BIGINT, INT, STRING, columns, combine
from skyledger.session import shuffle_partitions
from skyledger.sources.filesystem import resolve_arrow_path
from skyledger.sources.scratch import materialize

# If no split point is found within this many bytes, the rest of the file becomes a single chunk.
_MAX_SEARCH_BYTES = 128 << 20

_CHUNK_KEY_SCHEMA = columns(file_name=STRING, first_pos=INT)
_RANGE_SCHEMA = combine(
    _CHUNK_KEY_SCHEMA,
    columns(
        path=STRING, opener=BinaryType(), start=BIGINT, end=BIGINT, closer=BinaryType()
    ),
)
_CHUNK_SCHEMA = combine(_CHUNK_KEY_SCHEMA, columns(content=BinaryType()))


class SplitPoint(NamedTuple):
    """A record boundary at which the leading bytes of a file can be split.

    The bytes up to ``end``, followed by ``closer``, form a file containing ``records`` records.
    ``opener``, followed by the bytes from ``resume`` onward, forms a file of the remaining records.
    """

    records: int
    end: int
    closer: bytes
    opener: bytes
    resume: int


class ChunkRange(NamedTuple):
    """A chunk's first record position and byte range, with the prefix and suffix that make it parseable."""

    first_pos: int
    opener: bytes
    start: int
    end: int
    closer: bytes


class RecordFormat(NamedTuple):
    """Callbacks that find the last split point in a buffer, if any, and validate a chunk's ``content``."""

    last_cut: Callable[[bytes], SplitPoint | None]
    is_sound: Callable[[], Column]


def find_chunk_ranges(
    file: pa.NativeFile,
    find_split_point: Callable[[bytes], SplitPoint | None],
    chunk_bytes: int,
) -> Iterator[ChunkRange]:
    """Scan a file once and yield its chunk ranges, each about ``chunk_bytes`` long unless a record is longer."""
    first_pos, prefix, start, buffer = 0, b"", 0, b""
    while len(buffer) < _MAX_SEARCH_BYTES and (
        data := file.read(max(chunk_bytes, len(buffer)))
    ):
        buffer += data
        if split := find_split_point(buffer):
            buffer_offset = start - len(prefix)
            yield ChunkRange(
                first_pos, prefix, start, buffer_offset + split.end, split.closer
            )
            first_pos = first_pos + split.records
            prefix = split.opener
            start = buffer_offset + split.resume
            buffer = prefix + buffer[split.resume :]
    yield ChunkRange(first_pos, prefix, start, file.size(), b"")


def _open_input_file(path: str) -> pa.NativeFile:
    folder, _, name = path.rpartition("/")
    fs, folder_path = resolve_arrow_path(folder)
    return fs.open_input_file(f"{folder_path}/{name}")


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition small rows that each trigger heavy I/O and so need more tasks than their size suggests."""
    return df.repartition(shuffle_partitions(df.sparkSession))


def _plan_chunk_ranges(
    files: DataFrame,
    find_split_point: Callable[[bytes], SplitPoint | None],
    chunk_bytes: int,
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with _open_input_file(row["path"]) as file:
                for chunk_range in find_chunk_ranges(
                    file, find_split_point, chunk_bytes
                ):
                    yield pa.RecordBatch.from_pylist(
                        [row | chunk_range._asdict()], to_arrow_schema(_RANGE_SCHEMA)
                    )

    return _repartition_for_io(files.select("file_name", "path")).mapInArrow(
        scan_partition, _RANGE_SCHEMA
    )


def _read_chunk_contents(ranges: DataFrame, max_bytes: int) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            length, content = row["end"] - row["start"], None
            if length <= max_bytes:
                with _open_input_file(row["path"]) as file:
                    content = (
                        row["opener"]
                        + file.read_at(length, row["start"])
                        + row["closer"]
                    )
            yield pa.RecordBatch.from_pylist(
                [row | {"content": content}], to_arrow_schema(_CHUNK_SCHEMA)
            )

    chunks = _repartition_for_io(ranges).mapInArrow(read_partition, _CHUNK_SCHEMA)
    return chunks.withColumn(
        "content", F.try_validate_utf8(F.col("content").cast("string"))
    )


def read_in_chunks(
    files: DataFrame, record_format: RecordFormat, chunk_bytes: int, max_bytes: int
) -> DataFrame:
    """Return ``(file_name, first_pos, content)`` for each chunk of the files given by ``file_name`` and ``path``.

    Files are accepted or rejected as a whole, so a file with an invalid chunk is returned unsplit and
    validated like a small file. Content that is not valid UTF-8 or exceeds ``max_bytes`` is null.
    """
    ranges = materialize(_plan_chunk_ranges(files, record_format.last_cut, chunk_bytes))
    invalid_chunks = _read_chunk_contents(ranges, max_bytes).where(
        ~record_format.is_sound().eqNullSafe(True)
    )
    invalid_files = materialize(invalid_chunks.select("file_name").distinct())
    empty_bytes = F.lit(b"")
    whole_file_ranges = (
        ranges.join(invalid_files, "file_name")
        .groupBy("file_name", "path")
        .agg(
            F.min("first_pos").alias("first_pos"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumns({"opener": empty_bytes, "closer": empty_bytes})
    )
    return _read_chunk_contents(
        ranges.join(invalid_files, "file_name", "left_anti").unionByName(
            whole_file_ranges
        ),
        max_bytes,
    )
