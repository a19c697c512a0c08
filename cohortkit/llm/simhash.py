"""Near-duplicate texts by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most two bits, some segment is equal in both, and the segment after it differs
in at most two bits.  The Golay code turns that second segment into a few
codeword numbers, one of which both sides share.  So each fingerprint gets a
few keys, and fingerprints within two bits meet under one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import map_portions
from cohortkit.llm.components import components

MOST_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GOLAY = 0b110001110101  # generator polynomial of the binary Golay code of length 23
CROWD = 64  # fingerprints under one key that are compared in pairs


def words_of(text: str) -> list[bytes]:
    """Words of a text, A-Z lower-cased; only ASCII white space parts them."""
    return text.encode().lower().split()


def fingerprint(words: list[bytes], size: int = 3) -> int:
    """64-bit SimHash over the runs of ``size`` words, repeats included; 0 without words."""
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= size:
        return xxhash.xxh64_intdigest(text, 42)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    ends = (starts + lengths - 1)[size - 1:].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[a:b], 42) for a, b in zip(starts.tolist(), ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes(), "big")


def syndromes(segment: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit numbers divided by the generator polynomial."""
    rest = segment.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def golay_errors() -> np.ndarray:
    """For each syndrome the errors of up to four bits that give it: one or six, filled up by repetition."""
    found: list[list[int]] = [[] for _ in range(2048)]
    errors = [sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)]
    for error, syndrome in zip(errors, syndromes(np.array(errors, np.int64)).tolist()):
        found[syndrome].append(error)
    return np.array([(x * 6)[:6] for x in found], np.int64)


def fuzzy_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, and the place of the fingerprint of each key."""
    keys, owners = [], []
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for i, same in enumerate(parts):
        near = parts[(i + 1) % len(parts)]
        codewords = (near[:, None] ^ errors[syndromes(near)]) >> 11
        new = np.ones(codewords.shape, bool)
        new[:, 1:] = codewords[:, 1:] != codewords[:, :1]  # six different ones, or one six times
        keys.append((((i << 22 | same) << 12)[:, None] | codewords)[new])
        owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    errors = golay_errors()
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys, owners = fuzzy_keys(prints.view(np.uint64), errors)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], ["key", "print"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints under equal keys, from rows sorted by key.

    Gives pairs within two bits.  A key with more than CROWD fingerprints gives
    these alone instead, paired with nothing.
    """
    held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def compared(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        crowded = np.repeat(sizes > CROWD, sizes)
        alone = prints[crowded]
        keys, prints = keys[~crowded], prints[~crowded]
        a, b = [alone], [np.zeros(0, np.int64)]
        i = np.arange(len(keys))
        for step in range(1, CROWD):
            i = i[i + step < len(keys)]
            i = i[keys[i] == keys[i + step]]
            if not len(i):
                break
            near = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= MOST_BITS]
            a.append(prints[near])
            b.append(prints[near + step])
        b = np.concatenate(b)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(a)), pa.concat_arrays([pa.nulls(len(alone), pa.int64()), pa.array(b)])], ["a", "b"])

    for batch in batches:
        keys = np.r_[held_keys, batch.column(0).to_numpy(zero_copy_only=False)]
        prints = np.r_[held, batch.column(1).to_numpy(zero_copy_only=False)]
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield compared(keys[:last], prints[:last])
        held_keys, held = keys[last:], prints[last:]
        if len(held) > 20_000 + CROWD:  # a crowd: all but a remainder that still shows it can go on
            yield pa.RecordBatch.from_arrays([pa.array(held[CROWD + 1:]), pa.nulls(len(held) - CROWD - 1, pa.int64())],
                                             ["a", "b"])
            held_keys, held = held_keys[:CROWD + 1], held[:CROWD + 1]
    yield compared(held_keys, held)


def close_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints of ``prints`` (print long) within two bits.

    Where many fingerprints share a key, they are not compared in pairs.  Two
    numbers within two bits of each other are both within one bit of a third,
    so each gives its 65 numbers within one bit, and those that share one are
    tied to the least of them.  At most 65 fingerprints can share one.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    met = (prints.mapInArrow(_emit_keys, "key long, print long")
           .repartition("key").sortWithinPartitions("key")
           .mapInArrow(_meet, "a long, b long").distinct().checkpoint())
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    crowd = met.where("b IS NULL").select("a", F.explode(flips).alias("flip"))
    least = F.min("a").over(Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip"))))
    tied = crowd.select("a", least.alias("b")).where("a <> b").distinct()
    return met.where("b IS NOT NULL").union(tied)


def near_duplicates(docs: DataFrame, shingle_words: int = 3,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document: (key, fingerprint, component_id).

    ``key`` must be an integer column.  Documents are linked when their
    fingerprints differ in at most two bits; a group holds all that links
    reach, and is named by its smallest key.

    Texts that are null, empty or only white space have fingerprint 0 and are
    linked like any others.  Texts of fewer words than a shingle are hashed
    whole.  Repeated rows stay repeated, in one group.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            found = [fingerprint(words_of(t or ""), shingle_words) for t in batch.column("text").to_pylist()]
            return {"key": batch.column("key"), "print": pa.array(np.array(found, np.uint64).view(np.int64))}
        return work

    prints = map_portions(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "text",
                          "key long, print long", start).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("key").alias("first")).checkpoint()
    links = (close_prints(distinct.select("print"))
             .join(distinct.select(F.col("print").alias("a"), F.col("first").alias("from")), "a")
             .join(distinct.select(F.col("print").alias("b"), F.col("first").alias("to")), "b")
             .select(F.col("from").alias("a"), F.col("to").alias("b")))
    groups = (distinct.join(components(links), distinct["first"] == F.col("node"), "left")
              .select("print", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
