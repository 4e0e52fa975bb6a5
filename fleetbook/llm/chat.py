"""Chat training texts with a loss mask that is aligned to the tokens.

A conversation is rendered as a whole and encoded once, with the place of each
token. The places of the assistant's texts are known from rendering, so a binary
search in them tells which tokens the loss covers.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.common import bound_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# What common chat templates take for control: "<|", "<s>", "</s>", "[INST]" and "[/INST]".
_CONTROL = r"(?=\||/?s>|/?INST\])"
_ESCAPE = re.compile(r"([<\[])(!*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])!(!*)" + _CONTROL)
FORMATTED = "conv_id long, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Put a ``!`` (one more, if some are there) into every control string."""
    return _ESCAPE.sub(r"\1!\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of a conversation and the (start, end) of each learned text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """The turns that a rendered text holds."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, text = part.split(TEXT, 1)
        turns.append((unescape(role), unescape(text.removesuffix(END))))
    return turns


@lru_cache(2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def covered(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which token spans share a character with one of the sorted, disjoint ``spans``."""
    after = np.searchsorted(spans[:, 1], starts, side="right")
    reach = np.append(spans[:, 0], np.iinfo(np.int64).max)
    return (reach[after] < ends) & (starts < ends)


def format_conversations(turns: DataFrame, definition: str) -> DataFrame:
    """One row per conversation: its text, token ids, their places and the loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Turns are in order of ``turn``, then role and text; repeated rows are turns
    of their own, and null roles and texts are empty. ``definition`` is the JSON text
    of a tokenizer; the marks of the template become special tokens of it, so a
    token never reaches over the edge of a text.
    """
    bound_batches(turns.sparkSession)
    grouped = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def run(batches):
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for i in range(len(batch)):
                text, spans = render([(t["role"], t["text"]) for t in batch.column(1)[i].as_py()])
                coded = tokenizer.encode(text, add_special_tokens=False)
                places = np.array(coded.offsets, np.int64).reshape(-1, 2)
                loss = covered(places[:, 0], places[:, 1], spans)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.array([text]),
                     *(pa.array([x], pa.list_(pa.int32())) for x in (coded.ids, *places.T.astype(np.int32))),
                     pa.array([loss], pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    return grouped.mapInArrow(run, FORMATTED)


def learned_text(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the loss mask, as it was before escaping."""
    starts, ends = starts[loss], ends[loss]
    if not len(starts):
        return ""
    # Tokens that share a character, or touch, belong to one stretch.
    first = np.append(True, starts[1:] > np.maximum.accumulate(ends)[:-1])
    begin = np.flatnonzero(first)
    stop = np.maximum.reduceat(ends, begin)
    return "".join(unescape(formatted[a:b]) for a, b in zip(starts[begin].tolist(), stop.tolist()))


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of all text under the
    loss mask) and ``formatted_chars``.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                text = batch.column(1)[i].as_py()
                starts, ends, loss = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (3, 4, 5))
                turns, learned = turns_of(text), learned_text(text, starts, ends, loss)
                whole = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(learned),
                             sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
