"""Score documents with a recurrent language model trained on the corpus.

Words are put into classes by their endings.  A word's probability is that of
its class times that of the word within the class.  A recurrent network
predicts both from the text so far.  Only the most frequent words of a class
have outputs of their own: the others share one, and each has a part of it by
its count.  So the network stays small whatever the number of different words.

The network is trained where the data is, in rounds.  In each round every task
starts from the same weights and reads its share of another part of the
training documents, and the weights of all tasks are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import map_portions, portions
from cohortkit.llm.recurrent import Network, Steps

CLASSES = 128
SLOTS = 32  # outputs for the words of a class; the first stands for all words without their own
UNUSED = -30.0  # log-probability of an output that no word has
ROUNDS = 4
COMMON = 100_000  # most frequent words, whose counts every task holds; the others are joined
LEARNT_LANES, SCORED_LANES = 256, 256
STRETCH = 500  # words
READ_AT_ONCE = 12_000_000  # bytes of text
END = b""  # stands for the end of a text
MARKS = b".,;:!?\"'()[]|*$%&#-"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text and its end; A-Z lower-cased, parted by ASCII white space."""
    return [*(text or "").encode().lower().split(), END]


def ending(word: bytes) -> bytes:
    """The last bytes of a word without its marks, and the first mark after them."""
    bare = word.rstrip(MARKS)
    return bare[-3:] + b" " + word[len(bare):len(bare) + 1] if word else END


def read_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of many texts as ``words_of`` gives them.

    Returns the different words, the number of each text's words in them, text
    after text, and where each text starts among these, with the end of the last.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # What follows the last space is empty, as is an empty text: that is the end.
    closed = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(closed)
    words = split.flatten().dictionary_encode()
    return words.dictionary.cast(pa.binary()), words.indices.to_numpy(), split.offsets.to_numpy()


def ending_numbers(words: pa.Array) -> np.ndarray:
    """A number for each word, the same for words of the same ``ending``."""
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1].astype(np.int64)
    read = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:edges[-1]]
    read = np.concatenate([read, np.zeros(3, np.uint8)])  # so that no place looked at is outside
    bare = np.ones(256, bool)
    bare[list(MARKS)] = False
    # The last byte that is no mark, up to each byte.
    last = np.maximum.accumulate(np.where(bare[read], np.arange(len(read), dtype=np.int32), -1))
    start, stop = edges[:-1], edges[1:]
    end = np.where(stop > start, np.maximum(last[stop - 1] + 1, start), start)
    number = np.where(end < stop, read[end] + np.int64(1), 0)
    for i in (1, 2, 3):
        number = number * 257 + np.where(end - i >= start, read[end - i] + np.int64(1), 0)
    return number


class Outputs:
    """``class * SLOTS + slot`` of words.

    ``listed`` has the words with an output of their own.  Class 0 takes all
    endings that are not listed.
    """

    def __init__(self, endings: list[bytes], listed: dict[bytes, int]):
        # An ending without the space before its mark is a word with this ending.
        numbers = ending_numbers(pa.array([e.replace(b" ", b"") for e in endings], pa.binary()))
        order = np.argsort(numbers)
        self.numbers, self.classes = np.append(numbers[order], -1), np.append(order + 1, 0).astype(np.int32)
        self.listed, self.codes = pa.array(list(listed), pa.binary()), np.array([*listed.values(), 0], np.int32)

    def of(self, words: pa.Array) -> np.ndarray:
        numbers = ending_numbers(words)
        at = np.searchsorted(self.numbers[:-1], numbers)
        codes = np.where(self.numbers[at] == numbers, self.classes[at], 0) * np.int32(SLOTS)
        own = pc.index_in(words, self.listed).fill_null(-1).to_numpy()
        return np.where(own >= 0, self.codes[own], codes)


def list_words(endings: list[bytes], common: dict[bytes, int]) -> dict[bytes, int]:
    """Outputs for the most frequent words of each class; ``common`` has words by falling count."""
    classes, used, listed = Outputs(endings, {}), [1] * CLASSES, {}
    for word, code in zip(common, classes.of(pa.array(list(common), pa.binary())).tolist()):
        c = code // SLOTS
        if used[c] < SLOTS:
            listed[word] = code + used[c]
            used[c] += 1
    return listed


def count_words(docs: DataFrame) -> DataFrame:
    """(word binary, n) over the texts of ``docs``, their ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text", READ_AT_ONCE):
            words, numbers, _ = read_words(part.column("text"))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(numbers, minlength=len(words)))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_sizes(counts: DataFrame) -> DataFrame:
    """(ending binary, n, words) over a table of word counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pa.array(list(map(ending, batch.column("word").to_pylist())), pa.binary())
            yield pa.RecordBatch.from_arrays([ends, batch.column("n")], ["ending", "n"])

    return (counts.mapInArrow(run, "ending binary, n long").groupBy("ending")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words")))


def train(docs: DataFrame, endings: list[bytes], listed: dict[bytes, int], first: np.ndarray) -> np.ndarray:
    """Weights after every task has read its part of ``docs`` once, averaged by the words read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs, network, read = Outputs(endings, listed), Network(CLASSES, SLOTS, first), 0
        for batch in batches:
            for part in portions([batch], "text", READ_AT_ONCE):
                words, numbers, starts = read_words(part.column("text"))
                codes = outputs.of(words)[numbers]
                # Long texts are learnt in stretches, so that all lanes are busy.
                network.learn(Steps([codes[i:min(i + STRETCH, stop)] for start, stop in pairwise(starts.tolist())
                                     for i in range(start, stop, STRETCH)], CLASSES, SLOTS, LEARNT_LANES))
                read += len(codes)
        if read:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(first), dtype=np.int32)), pa.array(network.flat.astype(np.float64) * read),
                 pa.array(np.full(len(first), read))], ["at", "weight", "read"])

    rows = (docs.select("text").mapInArrow(run, "at int, weight double, read long").groupBy("at")
            .agg((F.sum("weight") / F.sum("read")).alias("weight")).collect())  # as many as the network has weights
    trained = first.copy()
    for row in rows:
        trained[row["at"]] = row["weight"]
    return trained


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probability of every document, learnt from four fifths of them.

    Documents whose ``crc32(key) % 5`` is 1 are held out from all learning.
    Returns (key, held_out, n_tokens, n_known, train_tokens, base_score,
    score); ``base_score`` uses word counts alone.  Counts get 0.5 added, and
    one unknown word is allowed for, in the whole and in each class.  A text may
    be of any length: memory grows with the words of a portion alone.

    Null and empty texts consist of their end.  Keys may be null or repeated:
    every row is scored by its own text, and rows without a key are learnt
    from.  If all documents are held out, no word is known and the network is
    untrained.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = dict(docs.dtypes)[key]
    held_out = F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 1, F.lit(False))
    docs = docs.select(F.col(key).alias("key"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = docs.where("NOT held_out")

    counts = count_words(training).checkpoint()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    sizes = class_sizes(counts).checkpoint()
    largest = sizes.orderBy(F.desc("n"), "ending").limit(CLASSES - 1).collect()
    endings = [bytes(r["ending"]) for r in largest]
    common = {bytes(r["word"]): r["n"]
              for r in counts.orderBy(F.desc("n"), "word").limit(COMMON).toLocalIterator()}
    listed = list_words(endings, common)

    # What counts alone say: the weight of each output, 0.5 for each word and for one unknown word of each class.
    weight = np.zeros((CLASSES, SLOTS))
    weight[1:len(largest) + 1, 0] = [r["n"] + 0.5 * (r["words"] + 1) for r in largest]
    weight[0, 0] = n + 0.5 * (v + len(largest) + 1) - weight[1:, 0].sum()
    own = {code: common[word] + 0.5 for word, code in listed.items()}
    weight.flat[list(own)] = list(own.values())
    weight[:, 0] -= weight[:, 1:].sum(axis=1)
    in_class = weight.sum(axis=1)
    network = Network(CLASSES, SLOTS)
    *_, bias, _, word_bias = network.parts(network.flat)
    bias[:] = np.log(np.maximum(in_class, 0.5) / in_class.sum())
    word_bias[:] = np.where(weight > 0, np.log(np.maximum(weight, 0.5) / np.maximum(in_class, 0.5)[:, None]), UNUSED)
    weights = network.flat
    for i in range(ROUNDS):
        part = F.pmod(F.xxhash64("key", "text"), F.lit(ROUNDS)) == i
        weights = train(training.where(part), endings, listed, weights)
    # A word's own count has no part in the score if it has its own output; the others share theirs by count.
    shares = np.log10(np.maximum(weight, 0.5)).ravel()
    common_words = pa.array(list(common), pa.binary())
    common_logs = np.array([*(log10(k + 0.5) for k in common.values()), 0.0])  # 0 for words that are not common

    def start():
        outputs, network = Outputs(endings, listed), Network(CLASSES, SLOTS, weights)

        def work(batch: pa.RecordBatch) -> dict:
            words, numbers, starts = read_words(batch.column("text"))
            lengths = np.diff(starts)
            codes = outputs.of(words)[numbers]
            scores = network.score(Steps(np.split(codes, starts[1:-1]), CLASSES, SLOTS, SCORED_LANES), len(lengths))
            of_common = pc.index_in(words, common_words).fill_null(-1).to_numpy()
            # Each text's words that are not common, with how often they occur in it.
            at = np.flatnonzero((of_common < 0)[numbers])
            text = np.repeat(np.arange(len(lengths)), lengths)[at]
            met, times = np.unique(text * len(words) + numbers[at], return_counts=True)
            rare = pa.StructArray.from_arrays([words.take(pa.array(met % len(words))), pa.array(times)], ["word", "times"])
            ends = np.searchsorted(met, np.arange(len(lengths) + 1) * len(words))
            return {"key": batch.column("key"), "held_out": batch.column("held_out"), "n_tokens": lengths,
                    "n_common": lengths - np.bincount(text, minlength=len(lengths)),
                    "logs": np.add.reduceat(common_logs[of_common][numbers], starts[:-1]),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
                    "outputs": scores / log(10) - np.add.reduceat(shares[codes], starts[:-1])}
        return work

    read = map_portions(docs, "text", f"key {kind}, held_out boolean, n_tokens long, n_common long, logs double, "
                                      "outputs double, rare array<struct<word: binary, times: long>>", start)
    read = read.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # keys can be null or repeated
    # Only words beyond the common ones are shuffled, once for each document, so no word is frequent here.
    rare = (read.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word", "left")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"),
                                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_rare")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return read.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(log10(n + 0.5 * (v + 1)))).alias("base_score"),
        (logs + F.col("outputs")).alias("score"))
