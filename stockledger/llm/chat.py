"""Formatting of conversations for training, and reading them back.

Rows of a conversation are brought together and sorted by Spark, then pass a
compiled template as a stream, so a conversation of any length takes the
memory of a batch.  The result has a row for every stretch of text with equal
loss mask; joined in order they are the formatted conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.chat_template import compile_template, unescape

TEMPLATE = (
    "{% for m in messages %}<|{{ m.role | escape }}|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|end|>{% endfor %}"
)
_END = "<|end|>"
_ROWS = 2_000  # rows of an output batch


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= _ROWS:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``template``.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``trained``, each
    conversation's rows together and in order.  Turns run by number, then role
    and text, NULL first; repeated rows are turns of their own.  A NULL role or
    text is empty; rows with a NULL ``conv_id`` are one conversation.
    """
    compile_template(template)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("trained", pa.bool_())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = compile_template(template)

        def parts() -> Iterator[tuple]:
            for conv_id, messages in groupby(_rows(batches), lambda r: r["conv_id"]):
                for i, (trained, run) in enumerate(groupby(chat(messages), lambda p: p[1])):
                    yield conv_id, i, "".join(text for text, _ in run), trained

        return _batches(parts(), schema)

    keep = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", *keep).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(render, "conv_id long, part long, text string, trained boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse conversations formatted with :data:`TEMPLATE` and digest what they say.

    Takes the result of :func:`format_conversations` as it comes and returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    of each turn), ``loss_chars`` and ``loss_sha256`` (text under the loss mask)
    and ``formatted_chars``.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        unread = ""
        for part in parts:
            chars += len(part["text"])
            unread += part["text"]
            if part["trained"]:
                said = unescape(part["text"])
                loss_chars += len(said)
                loss.update(said.encode())
            while (end := unread.find(_END, unread.find("|>") + 2)) >= 0:
                role, text = unread[2:end].split("|>", 1)
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
                unread = unread[end + len(_END) :]
        if unread:
            raise ValueError(f"conversation {conv_id} does not end with a turn")
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(*g) for g in groupby(_rows(batches), lambda r: r["conv_id"])), schema)

    kinds = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(read, kinds)
