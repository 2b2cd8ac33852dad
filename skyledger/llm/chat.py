"""Rebuild conversations from their event logs and render them for training, with a loss mask.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The integers ``turn``
and ``message_id`` identify a message and order it within its conversation, and ``seq`` orders its events:

=============== ==========================================================================
``message``     sets the text, which may be empty if it has yet to be streamed
``delta``       appends to the text
``edit``        replaces the text
``regenerate``  discards the current response; its text and later deltas form the new one
``delete``      removes the message until a later ``message``, ``edit`` or ``regenerate``
=============== ==========================================================================
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ROWS_PER_BATCH = 64


class _Message(NamedTuple):
    turn: int | None
    message_id: int | None
    role: str
    text: str


def escape(text: str) -> str:
    """Double each backslash and insert one into every ``<|``, so the text contains no special tokens."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape`` and restore the escaped line feeds in a role."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _replay_events(events: Iterable[dict]) -> Iterator[_Message]:
    """Replay sorted events and yield the final state of each message."""
    for (turn, message_id), message_events in groupby(
        events, itemgetter("turn", "message_id")
    ):
        role, chunks, is_deleted = "", None, False
        for event, _ in groupby(message_events):
            role = event["role"] or role
            if event["kind"] in ("message", "edit", "regenerate"):
                chunks, is_deleted = [event["text"] or ""], False
            elif event["kind"] == "delta":
                chunks = chunks or []
                chunks.append(event["text"] or "")
            elif event["kind"] == "delete":
                is_deleted = True
        if chunks and not is_deleted:
            yield _Message(turn, message_id, role, "".join(chunks))


def _chunk_messages(
    messages: Iterable[_Message], max_characters: int
) -> Iterator[list[_Message]]:
    part, char_count = [], 0
    for message in messages:
        part.append(message)
        char_count += (
            len(TURN_START) + len(message.role) + len(message.text) + len(TURN_END)
        )
        if char_count >= max_characters:
            yield part
            part, char_count = [], 0
    if part:
        yield part


def _render_messages(messages: list[_Message]) -> dict:
    turns, loss_spans, offset = [], [], 0
    for message in messages:
        role = escape(message.role).replace("\n", "\\n")
        body = escape(message.text)
        header = f"{TURN_START}{role}\n"
        if message.role == TRAINED_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        turns.append(f"{header}{body}{TURN_END}\n")
        offset += len(turns[-1])
    return {
        "turn": messages[0].turn,
        "message_id": messages[0].message_id,
        "text": "".join(turns),
        "loss_spans": loss_spans,
    }


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields rows with ``conv_id`` and the ``output_ddl`` columns."""
    schema = StructType(
        [df.schema["conv_id"], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = enumerate(
            transform(row for batch in batches for row in batch.to_pylist())
        )
        for _, batch_rows in groupby(
            results, lambda indexed_row: indexed_row[0] // _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [row for _, row in batch_rows], arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def format_conversations(
    events: DataFrame, part_turns: int = 256, part_characters: int = 1 << 20
) -> DataFrame:
    """Replay an event log and render the final messages as one row per conversation, or per part of a long one.

    Columns: ``conv_id``; the ``turn`` and ``message_id`` of the part's first message, which order the parts;
    the rendered ``text``; and ``loss_spans``, the code point range ``[start, end)`` of each assistant text.
    Conversations are split every ``part_turns`` turn numbers and the sections are distributed across
    tasks, so conversation length is unbounded. A part also ends after the turn that reaches ``part_characters``.

    Duplicate events are applied once, and events with an unknown or null kind do not change the text.
    Null texts and roles are treated as empty. Null ids are valid keys and sort last. Ties in ``seq`` are
    broken by kind, role and text. A conversation with no remaining messages produces no rows.
    """

    def render_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, _), section_events in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for messages in _chunk_messages(
                _replay_events(section_events), part_characters
            ):
                yield {"conv_id": conv_id, **_render_messages(messages)}

    event_log = events.select(*EVENT_COLUMNS).withColumn(
        "section", F.floor(F.col("turn") / part_turns)
    )
    sorted_events = event_log.repartition("conv_id", "section").sortWithinPartitions(
        *map(F.asc_nulls_last, EVENT_COLUMNS)
    )
    output_ddl = "turn long, message_id long, text string, loss_spans array<struct<start: long, end: long>>"
    return _map_partitions(sorted_events, render_partition, output_ddl)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums for verifying their turns and loss mask.

    Columns per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role, line feed, text and line feed;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text within the loss spans; and ``formatted_chars``.
    SHA-256 is sequential, so all parts of a conversation are streamed in order through a single task.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            for part in parts:
                turns = parse_turns(part["text"])
                loss_text = "".join(
                    unescape(part["text"][span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                for name, value in zip(counts, (turns, loss_text, part["text"])):
                    counts[name] += len(value)
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **counts,
            }

    sort_keys = map(F.asc_nulls_last, ("conv_id", "turn", "message_id"))
    output_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partitions(
        formatted.repartition("conv_id").sortWithinPartitions(*sort_keys),
        digest_partition,
        output_ddl,
    )
