r"""Chat conversations as training text, with a mask of what to learn.

A turn becomes

    <turn ROLE>
    TEXT
    </turn>

where every \, < and > of a role or text gets a \ before it, so that no text
can imitate the marks and the original can be read back. Whole batches are
assembled at once: lengths give offsets, offsets give the place of every byte,
and headers and contents are copied into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook.llm import common as C

OPEN, MIDDLE, CLOSE = (np.frombuffer(x, np.uint8) for x in (b"<turn ", b">\n", b"\n</turn>\n"))
LEARNED = "assistant"
_MARKED = np.isin(np.arange(256), [ord(c) for c in "\\<>"])
_HEADER = re.compile(r"<turn ((?:[^\\<>]++|\\.)*+)>\n", re.DOTALL)

FORMATTED = "conv_id bigint, turn bigint, formatted string, loss_start bigint, loss_end bigint"


def _escaped_lengths(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(at) + np.diff(np.append(0, np.cumsum(_MARKED[data]))[at])


def _place(out: np.ndarray, starts: np.ndarray, data: np.ndarray, at: np.ndarray) -> None:
    """Copy each row of ``data``, escaped, to its start in ``out``."""
    marked = _MARKED[data]
    extra = np.append(0, np.cumsum(marked))
    to = np.arange(len(data)) + extra[1:] + np.repeat(starts - at[:-1] - extra[at[:-1]], np.diff(at))
    out[to] = data
    out[to[marked] - 1] = ord("\\")


def _points(data: np.ndarray) -> np.ndarray:
    """Code points before every byte position."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns, and the code point bounds of the text inside each."""
    role, role_at = C.flat_text(roles)
    text, text_at = C.flat_text(texts)
    role_size, text_size = _escaped_lengths(role, role_at), _escaped_lengths(text, text_at)
    at = np.append(0, np.cumsum(len(OPEN) + role_size + len(MIDDLE) + text_size + len(CLOSE)))
    buffer = pa.allocate_buffer(int(at[-1]))
    out = np.frombuffer(buffer, np.uint8)
    role_start = at[:-1] + len(OPEN)
    text_start = role_start + role_size + len(MIDDLE)
    for mark, start in ((OPEN, at[:-1]), (MIDDLE, role_start + role_size), (CLOSE, text_start + text_size)):
        out[start[:, None] + np.arange(len(mark))] = mark
    _place(out, role_start, role, role_at)
    _place(out, text_start, text, text_at)
    points = _points(out)
    formatted = pa.LargeStringArray.from_buffers(len(roles), pa.py_buffer(at.astype(np.int64)), buffer)
    return formatted, points[text_start] - points[at[:-1]], points[text_start + text_size] - points[at[:-1]]


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every turn: conv_id, turn, formatted, loss_start, loss_end.

    A conversation's text is its turns' ``formatted`` in order. The loss bounds
    are code points in ``formatted``, and null for turns that are not learned.
    Null roles and texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in C.pieces(batches, "text"):
            formatted, start, end = assemble(batch.column("role"), batch.column("text"))
            skipped = np.array([r != LEARNED for r in batch.column("role").to_pylist()])
            columns = [
                batch.column("conv_id").cast(pa.int64()),
                batch.column("turn").cast(pa.int64()),
                formatted.cast(pa.string()),
                pa.array(start, pa.int64(), mask=skipped),
                pa.array(end, pa.int64(), mask=skipped),
            ]
            yield pa.record_batch(columns, ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return turns.select("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def parse(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    header = _HEADER.match(formatted)
    if not header or not formatted.endswith("\n</turn>\n"):
        raise ValueError("not a formatted turn")
    return unescape(header[1]), unescape(formatted[header.end() : -len(CLOSE)])


SUMMARY = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest conversations as their turns stream by; memory doesn't grow with their length."""
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, SUMMARY.split(", "))])
    current, state = None, None

    def row() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if state is None or conv != current:
                if state is not None:
                    done.append(row())
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse(formatted)
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(formatted[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield pa.record_batch([list(c) for c in zip(*done, strict=True)], schema)
    if state is not None:
        yield pa.record_batch([[v] for v in row()], schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Count and digest every conversation from its formatted turns.

    Turns with equal numbers follow each other in order of their text; those
    without a number come first. Turns without a conv_id form one conversation.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(_summaries, SUMMARY)
