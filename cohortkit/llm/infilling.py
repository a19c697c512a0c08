"""Turn documents into fill-in-the-middle examples.

A text is cut in two places between words, and its parts are written in
another order behind marks, so that a model learns to fill a gap from what
stands before and after it.

A text is looked at in blocks of fixed size.  A Fenwick tree over the blocks
holds how many units and how many characters each has.  Going down the tree
finds the block of a cut and the characters before it at once; only that block
is then searched for the exact place.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrow import map_portions

BLOCK = 4096  # bytes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


class Cut(NamedTuple):
    byte: int
    char: int


class BlockTree:
    """Unit ends and characters of a text by block, in two Fenwick trees of the same shape.

    A unit is a word with the white space before it, or the white space at
    the end of the text.
    """

    def __init__(self, raw: bytes):
        self.size = len(raw)
        data = np.frombuffer(raw, np.uint8)
        space = IS_SPACE[data]
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.chars = (data & 0xC0) != 0x80  # first bytes of characters
        starts = np.arange(0, self.size, BLOCK)
        counts = [np.add.reduceat(x, starts, dtype=np.int64) if self.size else np.zeros(0, np.int64)
                  for x in (self.ends, self.chars)]
        self.units = int(counts[0].sum())
        self.trees = [self.tree(c.tolist()) for c in counts]

    @staticmethod
    def tree(counts: list[int]) -> list[int]:
        """Node i, from 1 on, holds the sum of as many blocks up to i as its lowest set bit says."""
        sums = [0, *counts]
        for i in range(1, len(sums)):
            above = i + (i & -i)
            if above < len(sums):
                sums[above] += sums[i]
        return sums

    def after(self, units: int) -> Cut:
        """The place after so many units."""
        if not units:
            return Cut(0, 0)
        ends, chars = self.trees
        block, left, before = 0, units, 0
        step = 1 << (len(ends) - 1).bit_length()
        while step:
            if block + step < len(ends) and ends[block + step] < left:
                block += step
                left -= ends[block]
                before += chars[block]
            step >>= 1
        start = block * BLOCK
        at = start + int(np.flatnonzero(self.ends[start:start + BLOCK])[left - 1]) + 1
        return Cut(at, before + int(np.count_nonzero(self.chars[start:at])))


def arranged(text: str, name: str, seed: int, rate: int, suffix_first: int) -> tuple:
    """(n, form, output, prefix_chars, middle_chars) of one text; ``name`` and ``seed`` decide."""
    raw = text.encode()
    tree = BlockTree(raw)
    digits = sha256(f"{seed}:{name}".encode()).hexdigest()
    one, other, chosen, order = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tree.units, "plain", text, None, None
    first, last = map(tree.after, sorted((one % (tree.units + 1), other % (tree.units + 1))))
    prefix, middle, suffix = (raw[a:b].decode() for a, b in ((0, first.byte), (first.byte, last.byte), (last.byte, None)))
    if order % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return tree.units, form, output, first.char, last.char - first.char


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n, form, output, prefix_chars, middle_chars) for every document.

    ``rate`` percent of the texts are rearranged, of these ``suffix_first``
    percent as ``spm`` (suffix, prefix, middle), the others as ``psm``.  All
    others are ``plain``: their output is the text, and both lengths are null.
    What happens to a document depends on ``seed`` and its key alone; ``n`` is
    its number of units.

    Null and empty texts, and those that contain one of the marks, stay plain;
    the output is then empty or the text.  Rows without a key are all treated
    as if they had the same one, and repeated rows alike.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    names = ["n", "form", "output", "prefix_chars", "middle_chars"]

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            rows = [arranged(t or "", "" if k is None else k, seed, rate, suffix_first)
                    for k, t in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist())]
            return {"key": batch.column("key")} | dict(zip(names, map(list, zip(*rows))))
        return work

    kind = dict(docs.dtypes)[key]
    return map_portions(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                        f"key {kind}, n long, form string, output string, prefix_chars long, middle_chars long", start
                        ).withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
