"""Pack documents into sequences of a fixed number of tokens.

The plan is made from the number of pieces of each length, not from the
pieces: best-fit over these counts fills many sequences alike at a time.  Each
piece then takes the place planned for its rank among the pieces of its
length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import map_portions
from cohortkit.llm.bpe import Encoder, MergeTable

# Pieces of one length are ranked in so many groups, so that a frequent length is no single task's work.
LANES = 1000


def cut_documents(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32) for the token pieces of every text.

    Each text is closed by ``end_id``.  Only texts of more than ``size`` ids
    are cut; then the first piece is the short one.
    """
    table = MergeTable(vocabulary)
    end = end_id.to_bytes(4, "little")

    def start():
        encoder = Encoder(table)

        def work(batch: pa.RecordBatch) -> dict:
            rows = []
            for name, ids in zip(batch.column("key").to_pylist(),
                                 encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                rows += [(name, i, a, b - a, crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            return dict(zip(("key", "piece", "start", "length", "ids_crc32"), map(list, zip(*rows))))
        return work

    kind = dict(docs.dtypes)[key]
    return map_portions(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                        f"key {kind}, piece int, start long, length long, ids_crc32 long", start
                        ).withColumnRenamed("key", key)


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over the number of pieces of each length, the longest first.

    Rows are (length, first rank, last rank, first sequence, offset): the
    pieces of these ranks go to consecutive sequences, all at one offset.  The
    number of rows depends on ``size``, not on the number of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: runs of sequences
    frees: list[int] = []  # the keys of room that have runs, in order
    rows, sequences = [], 0

    def add(free: int, first: int, n: int) -> None:
        if not room[free]:
            insort(frees, free)
        room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(frees, length)
            if at == len(frees):
                n = -(-left // (size // length))
                add(size, sequences, n)
                sequences += n
            free = frees[at]
            first, n = room[free].pop()
            if not room[free]:
                frees.pop(at)
            taken = min(n, left)
            rows.append((length, rank, rank + taken - 1, first, size - free))
            rank, left = rank + taken, left - taken
            if taken < n:
                add(free, first + taken, n - taken)
            if free > length:
                add(free - length, first, taken)
    return rows


def pack(pieces: DataFrame, size: int = 2048, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` has ``length``, from 1 to ``size``, and ``piece`` beside the
    key, as ``cut_documents`` gives them.  Sequences are filled from offset 0
    without gaps.  Repeated rows are packed each; an empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    spark = pieces.sparkSession
    pieces = pieces.withColumn("lane", F.pmod(F.xxhash64(key, "piece"), F.lit(LANES))).checkpoint()
    lanes = pieces.groupBy("length", "lane").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in lanes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_places(counts, size),
                                 "length long, first long, last long, sequence long, offset long")
    earlier = (Window.partitionBy("length").orderBy("lane")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = lanes.select("length", "lane", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    in_lane = Window.partitionBy("length", "lane").orderBy(key, "piece", "ids_crc32")
    ranked = (pieces.withColumn("in_lane", F.row_number().over(in_lane) - 1)
              .join(before, ["length", "lane"]).withColumn("rank", F.col("before") + F.col("in_lane")))
    return (ranked.join(F.broadcast(plan), "length").where("rank BETWEEN first AND last")
            .select(*[c for c in pieces.columns if c != "lane"],
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
