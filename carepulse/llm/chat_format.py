"""Chat transcripts for training, rebuilt from event logs.

A log holds what happened to each message: streamed pieces (`delta`), replacements of its text (`edit`) and fresh
starts (`regenerate`). Logs are partitioned by conversation and message and folded in order of their sequence numbers;
the final messages are rendered as one text for each conversation, with the spans that a model should learn from.

Control strings mark the turns. Inside texts they get a backslash after their first character, which reading removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?(?:s|INST|ROLE)[>\]])"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|(?:\[ROLE\] (.*?) \[/ROLE\])?(.*?)</s>", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, message, role, text) from `events` (conv_id, turn, message, seq, kind, role, text).

    A message's text is what its last edit or regeneration gives, followed by the deltas after it; its role is that
    of its last event with one. Null texts are empty, null sequence numbers come first, and events of other kinds
    count as deltas.
    """
    fresh = F.col("kind").isin("edit", "regenerate")
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    event = F.struct("seq", F.coalesce(fresh, F.lit(False)).alias("fresh"), text.alias("text"), "role")
    grouped = events.groupBy("conv_id", "turn", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    ordered = grouped.select("conv_id", "turn", "message", F.expr(
        "array_sort(log, (a, b) -> CASE WHEN a.seq IS NULL AND b.seq IS NOT NULL THEN -1 "
        "WHEN b.seq IS NULL AND a.seq IS NOT NULL THEN 1 WHEN a.seq < b.seq THEN -1 WHEN a.seq > b.seq THEN 1 "
        "ELSE 0 END)").alias("log"))
    start = F.array_max(F.transform("log", lambda one, i: F.when(one["fresh"], i).otherwise(0)))
    roles = F.filter(F.transform("log", lambda one: one["role"]), lambda role: role.isNotNull())
    return ordered.withColumn("_start", start).select(
        "conv_id", "turn", "message", F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(F.filter("log", lambda one, i: i >= F.col("_start")), lambda one: one["text"]), "")
        .alias("text"))


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation in `events`, as `final_messages` takes them.

    Messages follow each other by turn (null first) and then by message. `loss_spans` gives the code points of
    `formatted` that hold assistant texts. A null role is formatted as an empty one.
    """
    messages = final_messages(events).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "message", "role", "text"))).alias("messages"))
    return messages.mapInArrow(
        _rendered, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What reads back from `format_conversations`: turn counts, and digests of the turns and of the learned text."""
    return formatted.mapInArrow(
        _digested, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long")


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns, and the spans of its assistant texts."""
    pieces, spans, at = ["<s>"], [], 3
    for role, text in turns:
        text = _PLAIN.sub(r"\1\\\2\3", text)
        if role == "user":
            piece = f"[INST] {text} [/INST]"
        elif role == "assistant":
            piece = text + "</s>"
            spans.append((at, at + len(text)))
        else:
            piece = f"[ROLE] {_PLAIN.sub(r'\1\\\2\3', role)} [/ROLE]{text}</s>"
        pieces.append(piece)
        at += len(piece)
    return "".join(pieces), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = []
    for found in _TURN.finditer(formatted, 3):
        asked, role, said = found.groups()
        turns.append(("user", unescape(asked)) if asked is not None else
                     ("assistant" if role is None else unescape(role), unescape(said)))
    return turns


def unescape(text: str) -> str:
    """A text without the backslashes that formatting put into control strings."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = [], []
        for messages in batch["messages"]:
            text, own = render([(one["role"].as_py() or "", one["text"].as_py()) for one in messages])
            texts.append(text)
            spans.append([{"start": start, "end": end} for start, end in own])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, _SPANS)],
            ["conv_id", "formatted", "loss_spans"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, text, spans in zip(*(batch[name].to_pylist() for name in batch.schema.names)):
            turns = read_turns(text)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            rows.append({
                "conv_id": conversation, "n_turns": len(turns),
                "turns_sha256": sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(text)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
