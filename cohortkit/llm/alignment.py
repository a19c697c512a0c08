"""Align the tokens of two vocabularies over a corpus.

Both cut the same bytes, so a token of one and a token of the other are linked
where their bytes overlap.  How often two ids are linked in the whole corpus
says how well one stands for the other.

Documents are worked on in chunks.  For each pair of ids a chunk has a bitmap
of the documents that hold it, in planes: plane 0 has the documents whose
number of links is odd, plane 1 those with the next binary digit, and so on.
Documents of a pair are counted by joining its planes with OR, its links by
the bits of each plane.  The counts go back along the bitmaps to every
document, so no text is encoded twice and no list of links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import portions
from cohortkit.llm.bpe import REMEMBERED, Encoder, MergeTable

CHUNK = 2_000_000  # bytes of text
SUMS = ("n_a", "n_b", "n_groups", "n_links")
POSTINGS = "chunk long, pair long, plane int, dense boolean, bits binary, links long, documents long"


class PieceEncoder:
    """Encodes texts with a sentencepiece model, remembering the words met so far.

    No piece reaches over a space into the next word, so words with single
    spaces between them are encoded one by one.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.piece_bytes(i) for i in range(self.model.vocab_size())]
        self.known: dict[str, bytes | None] = {}

    def piece_bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> bytes | None:
        """Little-endian 32-bit ids of the text with a space before it; None if they don't spell it."""
        ids = self.model.encode(text)
        if b"".join(map(self.pieces.__getitem__, ids)) != b" " + text.encode():
            return None
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes | None:
        if "  " in text or text[0] == " " or text[-1] == " ":
            return self.ids(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = []
        for word in text.split(" "):
            if word not in self.known:
                self.known[word] = self.ids(word)
            found.append(self.known[word])
        return None if None in found else b"".join(found)


class Links:
    """The tokens of several documents, joined, and where their bytes overlap.

    Every stretch between two neighbouring token ends, of either side, lies in
    one token of each: that is a link.
    """

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = np.concatenate(a), np.concatenate(b)
        a_ends, b_ends = np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b])
        is_end = np.zeros((2, a_ends[-1] + 1), bool)
        is_end[0, a_ends] = is_end[1, b_ends] = True
        ends = np.flatnonzero(is_end[0] | is_end[1])
        self.a_end, self.b_end = is_end[:, ends]
        self.common = self.a_end & self.b_end
        self.a_at = np.cumsum(self.a_end) - self.a_end
        self.b_at = np.cumsum(self.b_end) - self.b_end
        last = a_ends[np.cumsum([len(x) for x in a]) - 1]
        self.doc = np.searchsorted(last, ends)
        self.n = len(a)

    def sums(self) -> list[np.ndarray]:
        """The numbers of SUMS for each document."""
        return [np.bincount(self.doc[x], minlength=self.n) for x in (self.a_end, self.b_end, self.common)] + [
            np.bincount(self.doc, minlength=self.n)]

    def digests(self, digits: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Digest of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        group = np.cumsum(self.common) - self.common
        groups = [group[x] for x in (self.a_end, self.b_end)]
        a_up_to, b_up_to = (np.cumsum(np.bincount(g, minlength=group[-1] + 1)) for g in groups)
        # A token of A comes after all of both sides in earlier groups, one of B also after those of A in its own.
        a_place = np.arange(len(self.a)) + np.r_[0, b_up_to][groups[0]]
        b_place = np.arange(len(self.b)) + a_up_to[groups[1]]
        ids, after = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[a_place], ids[b_place] = self.a, self.b
        after[a_place[a_up_to - 1]] = ord("|")
        after[b_place[b_up_to - 1]] = ord(";")
        written, size = digits[ids], lengths[ids]
        written[np.arange(len(ids)), size] = after
        text = written[np.arange(written.shape[1]) <= size[:, None]].tobytes()
        tokens = np.cumsum(np.bincount(self.doc[self.a_end], minlength=self.n) + np.bincount(self.doc[self.b_end], minlength=self.n))
        stops = np.cumsum(size + 1)[tokens - 1].tolist()
        return [sha256(text[a:z - 1]).hexdigest() for a, z in zip([0, *stops], stops)]

    def pairs(self, b_ids: int) -> np.ndarray:
        return self.a[self.a_at].astype(np.int64) * b_ids + self.b[self.b_at]


def planes(pairs: np.ndarray, slots: np.ndarray, documents: int) -> dict[str, np.ndarray | pa.Array]:
    """Bitmaps over ``documents`` slots by pair and plane, from one (pair, slot) for each link.

    A bitmap with few bits is kept as the list of their 16-bit slots.
    """
    found, times = np.unique(pairs * documents + slots, return_counts=True)
    pair, slot = np.divmod(found, documents)
    parts = []
    for plane in range(int(times.max()).bit_length()):
        own = np.flatnonzero(times >> plane & 1)
        starts = np.flatnonzero(np.r_[True, np.diff(pair[own]) != 0]) if len(own) else own
        parts.append((plane, pair[own][starts], np.diff(np.r_[starts, len(own)]), slot[own].astype("<u2")))
    names, firsts = np.unique(pair, return_index=True)
    in_documents = np.diff(np.r_[firsts, len(pair)])  # a pair has a row here for each document, so this joins its planes
    columns: dict[str, list] = {c: [] for c in ("pair", "plane", "dense", "bits", "links", "documents")}
    seen = np.zeros(len(names), bool)
    for plane, own, sizes, held in parts:
        dense = sizes * 16 > documents
        stops = np.cumsum(sizes)
        sparse = held[~np.repeat(dense, sizes)]
        offsets = np.r_[0, np.cumsum(sizes[~dense] * 2)].astype(np.int32)
        lists = pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(sparse)])
        maps = []
        for i in np.flatnonzero(dense).tolist():
            bits = np.zeros(documents, bool)
            bits[held[stops[i] - sizes[i]:stops[i]]] = True
            maps.append(np.packbits(bits).tobytes())
        order = np.r_[np.flatnonzero(~dense), np.flatnonzero(dense)]
        at = np.searchsorted(names, own[order])
        columns["pair"].append(own[order])
        columns["plane"].append(np.full(len(own), plane, np.int32))
        columns["dense"].append(dense[order])
        columns["bits"] += [lists, pa.array(maps, pa.binary())]
        columns["links"].append(sizes[order] << plane)
        columns["documents"].append(np.where(seen[at], 0, in_documents[at]))  # told once for each pair
        seen[at] = True
    return {c: pa.concat_arrays(x) if c == "bits" else np.concatenate(x) for c, x in columns.items()}


def add_scores(batch: pa.RecordBatch, documents: int) -> np.ndarray:
    """(2, documents): links with the best partner, and the sum of the counts, from the bitmaps of one chunk."""
    out = np.zeros((2, documents), np.int64)
    dense = np.asarray(batch.column("dense"))
    times = np.int64(1) << batch.column("plane").to_numpy().astype(np.int64)
    weights = np.stack([times * np.asarray(batch.column("best")), times * batch.column("count").to_numpy()])
    lists = batch.column("bits").filter(pa.array(~dense))
    if len(lists):
        slots = np.frombuffer(b"".join(lists.to_pylist()), "<u2")
        sizes = np.fromiter(map(len, lists.to_pylist()), np.int64, len(lists)) // 2
        for row, weight in zip(out, weights[:, ~dense]):
            np.add.at(row, slots, np.repeat(weight, sizes))
    for bits, (best, count) in zip(batch.column("bits").filter(pa.array(dense)).to_pylist(), weights[:, dense].T):
        held = np.unpackbits(np.frombuffer(bits, np.uint8), count=documents).astype(bool)
        out[0, held] += best
        out[1, held] += count
    return out


def _index(docs: DataFrame, kind: str, vocabulary: str, model: str) -> DataFrame:
    """Chunks of documents: a row for each document with its own numbers, and one for each bitmap."""
    table = MergeTable(vocabulary)
    table.special = {}  # their strings are plain text
    with open(model, "rb") as file:
        proto = file.read()
    schema = f"key {kind}, slot int, {', '.join(f'{c} long' for c in SUMS)}, groups_sha256 string, {POSTINGS}"
    arrow = docs.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_encoder, b_encoder = Encoder(table), PieceEncoder(proto)
        a_sizes, b_sizes = (np.array(list(map(len, x.pieces))) for x in (table, b_encoder))
        written = [str(i).encode() for i in range(max(len(a_sizes), len(b_sizes)))]
        lengths = np.array(list(map(len, written)))
        digits = np.frombuffer(b"".join(w.ljust(lengths.max() + 1) for w in written), np.uint8).reshape(len(written), -1)
        chunk = TaskContext.get().partitionId() << 32

        def rows(n: int, **columns) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                (x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type)) if f.name in columns else pa.nulls(n, f.type)
                for f in arrow], schema=arrow)

        for batch in batches:
            for part in portions([batch], "text", CHUNK):
                texts = [t or "" for t in part.column("text").to_pylist()]
                b = [b_encoder.encode(t) if t else None for t in texts]
                whole = [i for i, ids in enumerate(b) if ids is not None]
                sums, digests = np.zeros((len(SUMS), len(texts)), np.int64), [""] * len(texts)
                if whole:
                    a = a_encoder.encode([" " + texts[i] for i in whole])
                    links = Links(*[[np.frombuffer(x, "<u4") for x in ids] for ids in (a, [b[i] for i in whole])], a_sizes, b_sizes)
                    sums[:, whole] = links.sums()
                    for i, digest in zip(whole, links.digests(digits, lengths)):
                        digests[i] = digest
                    postings = planes(links.pairs(len(b_sizes)), np.array(whole)[links.doc], len(texts))
                    n = len(postings["pair"])
                    yield rows(n, chunk=np.full(n, chunk), **postings)
                yield rows(len(texts), key=part.column("key"), slot=np.arange(len(texts)), chunk=np.full(len(texts), chunk),
                           groups_sha256=digests, **dict(zip(SUMS, sums)))
                chunk += 1

    return docs.mapInArrow(run, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """(pair, documents, count): in how many documents two ids are linked, and by how many links."""
    return (index.where("pair IS NOT NULL").groupBy("pair")
            .agg(F.sum("documents").alias("documents"), F.sum("links").alias("count")))


def align_tokens(docs: DataFrame, vocabulary: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Links between the tokens of two vocabularies, (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    A is ``vocabulary``, a ``tokenizers`` file of the byte-level BPE kind, B
    the sentencepiece ``model``.  A space is put before each text.  Groups are
    the stretches between places where tokens of both end.  The count of a
    pair of ids is its number of links in all documents.  ``n_best`` are a
    document's links whose count is the highest that their id of B has, ties
    included; ``count_sum`` adds up the counts of all its links.

    Null and empty texts, and those that the ids of B don't spell, have no
    tokens: zeros, and an empty digest.  Repeated rows count each, rows
    without a key too.  Other columns are ignored, and an empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = dict(docs.dtypes)[key]
    index = _index(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), kind, vocabulary, model).checkpoint()
    b_ids = sentencepiece.SentencePieceProcessor(model_file=model).vocab_size()
    counts = pair_counts(index).select("pair", "count", (F.col("pair") % b_ids).alias("b"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # no more rows than ids of B
    judged = counts.join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    scored = index.where("pair IS NOT NULL").select("chunk", "pair", "plane", "dense", "bits").join(judged, "pair")
    own = ["key", "slot", *SUMS, "groups_sha256"]
    documents = index.where("pair IS NULL").select("chunk", *own)
    names = ["key", *SUMS, "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, scores = None, [], None

        def finished() -> Iterator[pa.RecordBatch]:
            if held:
                rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                found = dict(zip(("n_best", "count_sum"), scores[:, rows.column("slot").to_numpy()]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[c]) if c in found else rows.column(c) for c in names], names)

        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(chunks)) + 1, len(chunks)] if len(chunks) else [0]
            for a, z in zip(cuts[:-1], cuts[1:]):
                if chunks[a] != chunk:
                    yield from finished()
                    chunk, held, scores = chunks[a], [], np.zeros((2, 0), np.int64)
                part = batch.slice(a, z - a)
                is_document = part.column("slot").is_valid()
                if (n := is_document.true_count):  # these come first
                    held.append(part.filter(is_document))
                    scores = np.pad(scores, ((0, 0), (0, n)))
                if n < len(part):
                    scores += add_scores(part.filter(part.column("slot").is_null()), scores.shape[1])
        yield from finished()

    together = (documents.unionByName(scored.drop("pair"), allowMissingColumns=True)
                .repartition("chunk").sortWithinPartitions("chunk", F.col("slot").asc_nulls_last()))
    return together.mapInArrow(
        run, f"key {kind}, {', '.join(f'{c} long' for c in names[1:-1])}, groups_sha256 string").withColumnRenamed("key", key)
