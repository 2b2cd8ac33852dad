"""Helpers for the steps that work on Arrow batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take some tens of bytes per byte of text, so texts are taken this many bytes at a time.
_CHUNK_BYTES = 2 << 20
_MAX_PENDING_ROWS = 1_000_000


def iter_chunk_slices(*texts: pa.Array) -> Iterator[slice]:
    """Cut the rows of one or more text columns into runs of about 2 MB. A text is never cut."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_texts(
    compute: Callable[..., pa.Array], result_type: str, *texts: Column
) -> Column:
    """A column computed from text columns, a piece at a time. Null texts arrive as empty ones."""

    def run(*columns: pa.Array) -> pa.Array:
        filled = [column.fill_null("") for column in columns]
        return pa.concat_arrays(
            [
                compute(*(column[piece] for column in filled))
                for piece in iter_chunk_slices(*filled)
            ]
        )

    return F.arrow_udf(run, result_type)(*texts)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A signed 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values), np.uint64
    ).view(np.int64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def build_list_array(
    sizes: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """Consecutive runs of values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


class TokenizedTexts(NamedTuple):
    """The words of some texts, end to end, as ``codes`` into a ``vocabulary``; ``sizes`` counts them per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    filled = pc.not_equal(parts.flatten(), "")
    words = parts.flatten().filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(parts).filter(filled).to_numpy()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.bincount(owners, minlength=len(texts)),
    )


def pre_aggregate(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add up the rows of equal keys as far as bounded memory allows, so that few leave the Python worker."""

    def summed(parts: list[pa.Table]) -> pa.Table:
        measures = [name for name in parts[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in measures])
        )
        return sums.rename_columns({f"{name}_sum": name for name in measures}).select(
            parts[0].column_names
        )

    pending: list[pa.Table] = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending)) > _MAX_PENDING_ROWS:
            pending = [summed(pending)]
            if len(pending[0]) > _MAX_PENDING_ROWS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from summed(pending).to_batches()
