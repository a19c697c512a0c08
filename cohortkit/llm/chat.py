"""Format conversations for training, with a loss mask over the assistant's tokens.

A boundary token stands before each turn's role, before its text and at the
end.  It is a special token of the vocabulary, so no other token reaches
across it.  Inside roles and texts a backslash is put into whatever could be
read as a boundary token, which ``read_turns`` takes out again.

A conversation is rendered whole and encoded once.  Adding up the lengths of
its tokens gives their offsets, and a binary search finds the tokens of each
assistant text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.bpe import Encoder, MergeTable

BOUNDARY = "<|endoftext|>"
OUTPUT = "conv_id long, formatted string, tokens array<int>, loss array<boolean>"
LETTERS_AT_ONCE = 2_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> str:
    """One text for the (role, text) turns of a conversation."""
    return "".join(f"{BOUNDARY}{escape(role)}{BOUNDARY}{escape(text)}" for role, text in turns) + BOUNDARY


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    parts = [unescape(p) for p in formatted.split(BOUNDARY)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def loss_mask(formatted: str, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """True for the tokens of assistant texts; ``lengths`` has the bytes of every vocabulary id."""
    offsets = np.r_[0, np.cumsum(lengths[tokens])]
    sizes = [len(p.encode()) for p in formatted.split(BOUNDARY)]
    starts = np.cumsum(np.array(sizes) + len(BOUNDARY)) - sizes - len(BOUNDARY)
    mask = np.zeros(len(tokens), bool)
    for i, (role, _) in enumerate(read_turns(formatted)):
        if role == "assistant":
            start = starts[2 * i + 2]
            first, end = np.searchsorted(offsets, (start, start + sizes[2 * i + 2]))
            mask[first:end] = True
    return mask


def masked_texts(tokens: np.ndarray, mask: np.ndarray, pieces: list[bytes]) -> list[str]:
    """The texts under the loss mask, read back from the tokens."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return [unescape(b"".join([pieces[t] for t in tokens[a:b].tolist()]).decode())
            for a, b in zip(edges[::2], edges[1::2])]


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per conversation: (conv_id, formatted, tokens, loss).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put
    in order of their number, null ones first; equal numbers are ordered by
    role and text, and repeated rows stay repeated turns.  Null roles and
    texts count as empty.  Other columns are ignored, and an empty table gives
    an empty result.  A task holds conversations until they
    come to ``LETTERS_AT_ONCE`` letters; none is cut, however long.
    """
    table = MergeTable(vocabulary)
    if BOUNDARY not in table.special:
        raise ValueError(f"the vocabulary has no special token {BOUNDARY}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = Encoder(table), np.array(list(map(len, table.pieces)))

        def finished(done: list[tuple[int, list]]) -> pa.RecordBatch:
            texts = [render(t) for _, t in done]
            tokens = [np.frombuffer(ids, "<i4") for ids in encoder.encode(texts)]
            return pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in done], pa.int64()), pa.array(texts, pa.string()),
                 pa.array(tokens, pa.list_(pa.int32())),
                 pa.array([loss_mask(*x, lengths) for x in zip(texts, tokens)], pa.list_(pa.bool_()))],
                ["conv_id", "formatted", "tokens", "loss"])

        done: list[tuple[int, list]] = []
        letters = 0
        for batch in batches:
            for conv_id, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if not done or done[-1][0] != conv_id:
                    if letters >= LETTERS_AT_ONCE:
                        yield finished(done)
                        done, letters = [], 0
                    done.append((conv_id, []))
                done[-1][1].append((role or "", text or ""))
                letters += len(role or "") + len(text or "") + 2 * len(BOUNDARY)
        if done:
            yield finished(done)

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, OUTPUT))
