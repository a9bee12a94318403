"""Format conversations with typed content parts as training text with a loss mask.

Turns are rendered map-side, then shuffled and concatenated into segments of bounded size, so no
task has to hold an arbitrarily long conversation in memory.

Turns are ordered by ``turn`` (nulls last), then by role and content. Duplicate rows are kept. A null
role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other input
columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat, expr, length, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from notespan.llm import arrays
from notespan.llm.chat_template import (
    MessageFlattener,
    TokenCosts,
    get_role_markers,
    parse_turns,
    unescape,
)
from notespan.llm.encoding import Encoder

# Message content schema. ``type`` is text, image, audio or document; unused fields may be omitted.
PARTS_TYPE = """array<struct<type: string, text: string, uri: string, width: int, height: int,
    seconds: double, pages: int>>"""

_ATTACHMENT_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "kind": pa.string(),
        "uri": pa.string(),
        "n_tokens": pa.int64(),
    }
)
_TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "opening": pa.string(),
        "content": pa.string(),
        "closing": pa.string(),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)

_ROWS_PER_BATCH = 2_000


def to_text_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages with one text part."""
    text_part = "named_struct('type', 'text', 'text', make_valid_utf8(text))"
    return turns.selectExpr("conv_id", "turn", "role", f"array({text_part}) AS parts")


def render_turns(
    messages: DataFrame, tokenizer: str, costs: TokenCosts = TokenCosts()
) -> DataFrame:
    """Flatten each message into escaped text and placeholders, without a shuffle.

    Args:
        messages: Rows with ``conv_id``, ``turn``, ``role`` and ``parts`` of type `PARTS_TYPE`.
        tokenizer: The tokenizer JSON, as returned by `load_tokenizer`.

    Returns:
        Rendered turns for `assemble_conversations`. ``n_tokens`` counts text tokens, attachment
        tokens, and one token each for the turn's opening and closing markers.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for rows in itertools.batched(_rows(batches), _ROWS_PER_BATCH):
            flattened = [MessageFlattener(row["parts"] or [], costs) for row in rows]
            token_ids = encoder.encode(
                pa.array([message.plain for message in flattened], "large_string")
            )
            for row, message, n_text_tokens in zip(
                rows, flattened, token_ids.value_lengths().to_pylist()
            ):
                row["opening"], row["closing"] = get_role_markers(row["role"])
                row["content"], row["attachments"] = (
                    message.content,
                    message.attachments,
                )
                row["n_tokens"] = (
                    2
                    + n_text_tokens
                    + sum(part.n_tokens for part in message.attachments)
                )
            yield pa.RecordBatch.from_pylist(rows, _TURN_SCHEMA)

    role_expr = "make_valid_utf8(coalesce(role, '')) AS role"
    normalized = messages.selectExpr("conv_id", "turn", role_expr, "parts")
    return normalized.mapInArrow(render_batches, from_arrow_schema(_TURN_SCHEMA))


def assemble_conversations(
    turns: DataFrame, block_turns: int = 1024, segment_chars: int = 1 << 20
) -> DataFrame:
    """Concatenate rendered turns into training text. A typical conversation produces one row.

    Long conversations are partitioned into blocks of ``block_turns`` turn numbers, and each block
    is split at turn boundaries roughly every ``segment_chars`` characters.

    Returns:
        ``conv_id``, ``block`` and ``segment``, which order the rows of a conversation; ``text``;
        ``loss_spans``, the code point ranges of the assistant's content; ``attachments`` in order,
        each with the offset of its placeholder; and ``n_tokens``.
    """
    block = expr(f"coalesce(turn div {block_turns}, {(1 << 63) - 1})")
    text = concat("opening", "content", "closing")
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "content"
    )
    cumulative_chars = F.sum(length(text)).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_with_offsets = turns.withColumn("block", block).withColumn(
        "start", cumulative_chars - length(text)
    )

    turn_struct = struct(
        "start",
        text.alias("text"),
        expr("start + length(opening) AS begin"),
        expr("IF(role = 'assistant', length(content), 0) AS learned"),
        "attachments",
    )
    segment = expr(f"start div {segment_chars} AS segment")
    segments = turns_with_offsets.groupBy("conv_id", "block", segment).agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        F.min("start").alias("origin"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments.selectExpr(
        "conv_id",
        "block",
        "segment",
        "array_join(turns.text, '') AS text",
        """transform(filter(turns, t -> t.learned > 0),
            t -> struct(t.begin - origin AS begin, t.begin - origin + t.learned AS end)
        ) AS loss_spans""",
        """flatten(transform(turns, t -> transform(t.attachments,
            a -> struct(t.begin - origin + a.offset AS offset, a.kind, a.uri, a.n_tokens)
        ))) AS attachments""",
        "n_tokens",
    )


def summarize_conversations(segments: DataFrame) -> DataFrame:
    """Parse assembled conversations and compute counts and checksums to audit the formatting.

    Hashing is order-dependent, so each conversation's segments are streamed through a single task.

    Returns:
        Per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and content, both
        newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss
        spans; ``formatted_chars``, ``n_attachments`` and ``n_tokens``.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_rows(batches), lambda row: row["conv_id"])
        for rows in itertools.batched(
            itertools.starmap(_summarize_conversation, conversations), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, _SUMMARY_SCHEMA)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "segment"
    )
    return sorted_segments.mapInArrow(
        summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = map(_values, batch.slice(start, _ROWS_PER_BATCH).columns)
            yield from (dict(zip(names, row)) for row in zip(*columns))


def _values(column: pa.Array) -> list:
    """Convert a column to a list, avoiding the Arrow scalar ``to_pylist`` creates per value and field.

    Null lists become empty lists, and integer struct fields that contain nulls become floats.
    """
    if pa.types.is_list(column.type):
        items = _values(column.flatten())
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return [
            items[begin:end]
            for begin, end in itertools.pairwise(arrays.sizes_to_offsets(sizes))
        ]
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _summarize_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(_SUMMARY_SCHEMA.names, 0)
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["begin"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return totals | digests | {"conv_id": conv_id}
