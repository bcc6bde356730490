"""Training text from chat logs: replay each message's events, then render the turns.

The log has a row for each event: conv_id, message (its place in the
conversation), seq, kind, role, text.  Kinds are ``message`` and ``edit`` (the
text is set), ``delta`` (text is appended) and ``regenerate`` (the text starts
anew).

The output has a row for each turn; a conversation's text is its turns' texts
in order.  So neither a long conversation nor its text has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash into each ``<|``, ``<\\|`` and so on, so that no mark appears in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def replay(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the state of each message after its events in the order of ``seq``.

    The last role given counts.  A null text is empty; an unknown or null kind
    sets the text.  Events with equal ``seq`` apply in the order of kind and text.
    """
    event = F.struct("seq", "kind", "text", "role")
    text = lambda e: F.coalesce(e["text"], F.lit(""))
    blank = F.struct(F.lit(None).cast("string").alias("role"), F.lit("").alias("text"))
    folded = F.aggregate(
        F.array_sort("_events"),
        blank,
        lambda state, e: F.struct(
            F.coalesce(e["role"], state["role"]).alias("role"),
            F.when(e["kind"] == "delta", F.concat(state["text"], text(e))).when(e["kind"] == "regenerate", "").otherwise(text(e)).alias("text"),
        ),
    )
    grouped = events.groupBy("conv_id", "message").agg(F.collect_list(event).alias("_events"))
    return grouped.withColumn("_state", folded).select("conv_id", "message", "_state.role", "_state.text")


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, message, formatted, loss_from, loss_to): each turn between marks, and which characters are learned.

    Only what an assistant wrote is learned; other turns have an empty range.
    A null role is an empty one.
    """
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    text = escape(F.col("text"))
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, text, F.lit(END)).alias("formatted"),
        F.char_length(head).cast("long").alias("loss_from"),
        (F.char_length(head) + F.when(F.col("role") == "assistant", F.char_length(text)).otherwise(0)).cast("long").alias("loss_to"),
    )


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = formatted[len(START) : -len(END)].split("\n", 1)
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def read_back(turns: DataFrame) -> DataFrame:
    """Digest of each conversation as parsed from its rendered turns.

    Returns conv_id, n_turns, turns_sha256 (role and text, each with a line
    feed), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars.
    """
    ship_package(turns.sparkSession)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, done = None, []

        def finished() -> tuple:
            conv, n, digest, chars, loss, size = state
            return conv, n, digest.hexdigest(), chars, loss.hexdigest(), size

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    if state is not None:
                        done.append(finished())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(formatted)
                learned = unescape(formatted[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(formatted)
            if done:
                yield batch_of(done)
                done = []
        if state is not None:
            yield batch_of([finished()])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select(F.col("conv_id").cast("long"), "formatted", "loss_from", "loss_to").mapInArrow(run, schema)
