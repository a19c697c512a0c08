"""Cut out passages that occur earlier in the corpus.

A byte goes if it lies in a string of 100 bytes that also starts earlier, in a
document with a smaller key or before in the same one.

Each document is cut into overlapping blocks.  The places of cuts depend only
on the text around them, so the inside of a repeated passage gives equal
blocks, which a join on their hashes finds.  Where a passage begins or ends,
blocks are equal in part: they share the least hash by which they were cut.
The texts of such blocks are brought together, and the maximal repeats of
their suffix array show which parts occur earlier.  The array is over stretches
that only occur as a whole, so it is far shorter than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import map_portions, portions
from cohortkit.llm.suffixes import maximal_repeats
from cohortkit.operators.ordering import with_position

LEAST = 100  # bytes of a repeated string
GRAM = 24  # bytes of the strings by whose hashes documents are cut
PORTION = 2_000_000  # bytes of text cut at a time
COMPARED = 1_000_000  # bytes of blocks in one suffix array
CROWD = 2_000_000  # bytes of blocks cut by the same hash that are compared in a suffix array
ODD = 0x9E3779B97F4A7C15
BLOCK = "anchor long, block long, doc long, start int, stop int"


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes, joined from those of 1, 2, 4, ... bytes."""
    power = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    power ^= power >> np.uint64(32)
    found, done, width = None, 0, 1
    while True:
        if size & width:
            n = len(text) - done - width + 1
            tail = power[done:done + n]
            found = tail if found is None else found[:n] * np.uint64(pow(ODD, width, 2**64)) + tail
            done += width
        if done == size:
            break
        power = power[:-width] * np.uint64(pow(ODD, width, 2**64)) + power[width:]
        width *= 2
    found = found * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def over_windows(choose: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest value, by ``choose``, of all windows of ``size`` values."""
    width = 1
    while width * 2 <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def with_own_repeats(grams: np.ndarray, least: np.ndarray, anchors: np.ndarray, starts: np.ndarray,
                     stops: np.ndarray) -> list[int]:
    """Blocks that have their anchor more than once, and so may repeat within themselves."""
    edge = np.zeros(LEAST - GRAM, np.uint64)
    chosen = np.flatnonzero(grams == over_windows(np.maximum, np.r_[edge, least, edge], LEAST - GRAM + 1))
    twice = np.flatnonzero(grams[chosen[1:]] == grams[chosen[:-1]])
    first = np.searchsorted(stops, chosen[twice + 1] + GRAM)
    last = np.searchsorted(starts, chosen[twice], "right")
    return sorted({b for a, z, g in zip(first.tolist(), last.tolist(), grams[chosen[twice]].tolist())
                   for b in range(a, z) if anchors[b] == g})


def cut_blocks(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Blocks of texts: anchor, hash, number of the text, start and stop.

    A block covers the neighbouring strings of LEAST bytes whose least gram
    hash, the anchor, is the same.  One that may repeat within itself comes a
    second time under another hash, so that its text will be compared.
    """
    joined = b"".join(texts)
    if len(joined) < LEAST:
        return *[np.zeros(0, np.int64)] * 5,
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.cumsum(sizes) - sizes
    grams = gram_hashes(np.frombuffer(joined, np.uint8), GRAM)
    anchors = over_windows(np.minimum, grams, LEAST - GRAM + 1)
    new = np.zeros(len(anchors) + 1, bool)
    new[0] = new[-1] = True
    new[1:-1] = anchors[1:] != anchors[:-1]
    long = sizes >= LEAST
    new[firsts[long]] = True
    new[(firsts + sizes)[long] - LEAST + 1] = True  # what starts here reaches into the next text
    cuts = np.flatnonzero(new)
    starts, stops = cuts[:-1], cuts[1:] - 1 + LEAST
    doc = np.searchsorted(firsts, starts, "right") - 1
    whole = stops <= (firsts + sizes)[doc]
    starts, stops, doc = starts[whole], stops[whole], doc[whole]
    digest = xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b]) for a, b in zip(starts.tolist(), stops.tolist())]), np.int64)
    rows = np.arange(len(starts))
    if twice := with_own_repeats(grams, anchors, anchors[starts], starts, stops):
        rows = np.r_[rows, twice]
        hashes = np.r_[hashes, ~hashes[twice]]
    starts, stops, doc = starts[rows], stops[rows], doc[rows]
    return anchors[starts].view(np.int64), hashes, doc, starts - firsts[doc], stops - firsts[doc]


def same_as_before(*columns: np.ndarray) -> np.ndarray:
    """True for rows that equal the row before them, such as one place that was compared in two ways."""
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for column in columns:
        same[1:] &= column[1:] == column[:-1]
    return same


def joined_spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """(doc, start, stop) without overlaps; touching spans become one."""
    if not len(doc):
        return doc, start, stop
    names, number = np.unique(doc, return_inverse=True)
    start, stop = (number << 32) + start, (number << 32) + stop
    order = np.argsort(start)
    start, reached = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, start[1:] > reached[:-1]])
    start, stop = start[new], reached[np.r_[new[1:], len(start)] - 1]
    return names[start >> 32], start & 0xFFFFFFFF, stop & 0xFFFFFFFF


def first_of_each(anchor: np.ndarray, block: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray
                  ) -> pa.RecordBatch:
    """Rows of BLOCK, where blocks that occur earlier among them have no hash and no anchor to meet others by.

    So however often a passage repeats, one row for each portion of text
    meets the others of its anchor.
    """
    order = np.lexsort((start, doc, block, anchor))
    order = order[~same_as_before(anchor[order], block[order], doc[order], start[order])]
    anchor, block, doc, start, stop = (x[order] for x in (anchor, block, doc, start, stop))
    again = same_as_before(anchor, block)
    # In order of place, neighbouring rows are alike and take less room in the shuffle.
    order = np.lexsort((start, doc))
    anchor, block, doc, start, stop, again = (x[order] for x in (anchor, block, doc, start, stop, again))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.where(again, doc * 31 + start, anchor)), pa.array(block, mask=again), pa.array(doc),
         pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["anchor", "block", "doc", "start", "stop"])


def _compare_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks in order of anchor, hash and place: those that go, and those to compare further.

    The second have their anchor.  They are the first with their hash, and
    their anchor has other hashes too.
    """
    held: list[np.ndarray] = [np.zeros(0, np.int64) for _ in range(6)]

    def judged(anchor, block, doc, start, stop, again) -> pa.RecordBatch:
        if not len(anchor):
            return None
        new = ~same_as_before(anchor, block, doc, start) | again
        anchor, block, doc, start, stop, again = (x[new] for x in (anchor, block, doc, start, stop, again))
        equal_anchor = (anchor[1:] == anchor[:-1]) & ~again[1:] & ~again[:-1]
        repeated = np.r_[False, equal_anchor & (block[1:] == block[:-1])] | again
        other = equal_anchor & (block[1:] != block[:-1])
        # An anchor has several hashes if any neighbours with it differ.
        group = np.cumsum(np.r_[0, ~equal_anchor])
        several = np.zeros(group[-1] + 1, bool)
        several[group[1:][other]] = True
        out = repeated | several[group]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[out], mask=repeated[out]), pa.array(doc[out]), pa.array(start[out].astype(np.int32)),
             pa.array(stop[out].astype(np.int32))], ["anchor", "doc", "start", "stop"])

    for batch in batches:
        again = np.asarray(batch.column("block").is_null())
        columns = [batch.column("anchor"), batch.column("block").fill_null(0), *batch.columns[2:]]
        now = [np.r_[h, c.to_numpy(zero_copy_only=False)] for h, c in zip(held, columns)] + [
            np.r_[held[5].astype(bool), again]]
        last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0  # the last anchor may go on
        done = judged(*[x[:last] for x in now])
        if done:
            yield done
        held = [x[last:] for x in now]
    done = judged(*held[:5], held[5].astype(bool))
    if done:
        yield done


def stretches(names: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Where strings, given by their numbers in order of place, begin a stretch that only occurs as a whole.

    ``new`` is true where a string does not follow on the one before.  A
    stretch ends where one of its strings is not always followed by the same
    string, and begins where it is not always preceded by the same.  So every
    maximal repeat consists of whole stretches.
    """
    begins, goes_on = new.copy(), ~new[1:]
    left, right = names[:-1][goes_on], names[1:][goes_on]
    last, first = np.zeros((2, names.max() + 1), bool)
    last[names[np.r_[new[1:], True]]] = True
    first[names[new]] = True
    neighbour = np.zeros(len(last), np.int64)
    neighbour[left] = right
    last[left[neighbour[left] != right]] = True
    neighbour[right] = left
    first[right[neighbour[right] != left]] = True
    begins[1:] |= last[names[:-1]] | first[names[1:]]
    return np.flatnonzero(begins)


def repeated_parts(slices: list[tuple[int, int, bytes]], salt: int = 0) -> tuple[np.ndarray, ...]:
    """(doc, start, stop) of what occurs earlier in ``slices`` of (doc, start, text).

    The suffix array is built over stretches of text that only occur as a
    whole, not over bytes.  They are found by hashes of all strings of LEAST
    bytes; ``salt`` changes the hashes.
    """
    none = np.zeros(0, np.int64)
    joined = b"".join(text for _, _, text in slices)
    sizes = np.array([len(text) for _, _, text in slices])
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(owner[LEAST - 1:] == owner[:len(owner) - LEAST + 1])
    hashes = gram_hashes(np.frombuffer(joined, np.uint8) ^ np.uint8(salt), LEAST)[at]
    # Strings that occur once need no suffix array.
    _, names, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    at, names = at[again], names[again]
    if not len(at):
        return none, none, none
    new = np.r_[True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0)]
    begins = stretches(names, new)
    first, stop = at[begins], at[np.r_[begins[1:], len(at)] - 1] + LEAST
    texts: dict[int, bytes] = {}
    for name, a, b in zip(names[begins].tolist(), first.tolist(), stop.tolist()):
        if texts.setdefault(name, joined[a:b]) != joined[a:b]:  # different strings share a hash
            return repeated_parts(slices, salt + 1)
    # Stretches that follow on each other stand side by side, with a value of its own after the last.
    spot = np.arange(len(begins)) + np.cumsum(new)[begins] - 1
    text = np.arange(spot[-1] + 2) + len(counts)
    text[spot] = names[begins]
    part = owner[first]
    docs, doc = np.unique([s[0] for s in slices], return_inverse=True)
    shift = (doc << 32) + np.array([s[1] for s in slices]) - firsts  # places are ordered by document, then by byte
    place, end = np.zeros((2, len(text)), np.int64)
    place[spot], end[spot] = first + shift[part], stop + shift[part]
    found, lengths = [], []
    judged: list[tuple[int, int, int]] = []  # ranges of the suffix array, each with its earliest occurrence
    for length, first, starts in maximal_repeats(text, 1):
        # Of repeats inside this one only the earliest is left; the others go already, over more bytes.
        group, rest = starts, len(starts)
        if judged and judged[-1][0] >= first:
            parts = []
            while judged and judged[-1][0] >= first:
                a, b, earliest = judged.pop()
                parts += [starts[b - first:rest], [earliest]]
                rest = a - first
            group = np.concatenate([*parts, starts[:rest]])
        places = place[group]
        least = places.argmin()
        found.append(group[places > places[least]])
        lengths.append(length)
        judged.append((first, first + len(starts), int(group[least])))
    later = np.concatenate([np.zeros(0, np.int64), *found])
    last = later + np.repeat(np.array(lengths, np.int64), list(map(len, found))) - 1
    return joined_spans(docs[place[later] >> 32], place[later] & 0xFFFFFFFF, end[last] & 0xFFFFFFFF)


def compare_strings(crowd: list[tuple[int, int, bytes]]) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Compare all strings of LEAST bytes in slices of (doc, start, text) by two hashes.

    Returns the spans (doc, start, stop) that occur earlier among them, and the
    first of each string, (hash, other hash, doc, start), to be compared with
    those of other slices.
    """
    raw = np.frombuffer(b"".join(text for _, _, text in crowd), np.uint8)
    docs, starts, sizes = (np.array(x, np.int64) for x in zip(*[(d, s, len(t)) for d, s, t in crowd]))
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(len(raw) - LEAST + 1)
    owner = np.searchsorted(firsts, at, "right") - 1
    whole = at + LEAST <= (firsts + sizes)[owner]
    at, owner = at[whole], owner[whole]
    one, other = (gram_hashes(r, LEAST)[at].view(np.int64) for r in (raw, raw ^ np.uint8(0x55)))
    doc, start = docs[owner], starts[owner] + at - firsts[owner]
    order = np.lexsort((start, doc, other, one))
    order = order[~same_as_before(one[order], other[order], doc[order], start[order])]
    one, other, doc, start = (x[order] for x in (one, other, doc, start))
    again = same_as_before(one, other)
    return (joined_spans(doc[again], start[again], start[again] + LEAST),
            tuple(x[~again] for x in (one, other, doc, start)))


def _compare_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From block texts in order of anchor: the parts that occur earlier.

    Blocks of one anchor that come to more than CROWD bytes are not put into
    one suffix array.  They are compared string by string in portions; the
    first of each string then comes out as a block of its own, to be compared
    with other portions by hash.  Parts that occur earlier have no hash, as in
    first_of_each().
    """
    ready: list[tuple[int, int, bytes]] = []
    group: list[tuple[int, int, bytes]] = []
    ready_size = size = 0
    anchor, crowded = None, False

    def rows(one, other, doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc * 31 + start if one is None else one),
             pa.nulls(len(doc), pa.int64()) if other is None else pa.array(other), pa.array(doc),
             pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["anchor", "block", "doc", "start", "stop"])

    def finished() -> Iterator[pa.RecordBatch]:
        """The group's parts if it is a crowd; others wait for a common suffix array."""
        nonlocal ready, ready_size
        if crowded and group:
            spans, (one, other, doc, start) = compare_strings(group)
            yield rows(None, None, *spans)
            yield rows(one, other, doc, start, start + LEAST)
        elif len(group) > 1:
            if ready and ready_size + size > COMPARED:
                yield rows(None, None, *repeated_parts(ready))
                ready, ready_size = [], 0
            ready += group
            ready_size += size

    for batch in batches:
        for a, doc, start, text in zip(*[c.to_pylist() for c in batch.columns]):
            if a != anchor:
                yield from finished()
                anchor, group, size, crowded = a, [], 0, False
            group.append((doc, start, text))
            size += len(text)
            if size > CROWD:
                crowded = True
                yield from finished()
                group, size = [], 0
    yield from finished()
    if ready:
        yield rows(None, None, *repeated_parts(ready))


def _by_anchor(blocks: DataFrame) -> DataFrame:
    # Start and stop take less room in the shuffle as one number.
    place = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("stop"))
    return (blocks.select("anchor", "block", "doc", place.alias("place"))
            .repartition("anchor").sortWithinPartitions("anchor", "block", "doc", "place")
            .select("anchor", "block", "doc", F.shiftright("place", 32).cast("int").alias("start"),
                    F.col("place").bitwiseAND(0xFFFFFFFF).cast("int").alias("stop"))
            .mapInArrow(_compare_hashes, "anchor long, doc long, start int, stop int"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, start, stop) in bytes for all that occurs earlier; spans may overlap.

    ``docs`` has doc long, text, and any other columns.  Texts are moved by a
    left join of ``docs`` with all its columns.  In one query with another such
    join on doc, Spark moves them once for both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions([batch], "text", PORTION):
                names = part.column("doc").to_numpy(zero_copy_only=False)
                anchor, block, doc, start, stop = cut_blocks([(t or "").encode() for t in part.column("text").to_pylist()])
                yield first_of_each(anchor, block, names[doc], start, stop)

    long = docs.select("doc", "text").where("octet_length(text) >= 100 AND doc IS NOT NULL")
    judged = _by_anchor(long.mapInArrow(run, BLOCK)).checkpoint()
    unclear = (judged.where("anchor IS NOT NULL").groupBy("doc")
               .agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("blocks")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            batch = batch.select(["doc", "text", "blocks"]).filter(batch.column("blocks").is_valid())
            for doc, text, blocks in zip(*[c.to_pylist() for c in batch.columns]):
                raw = text.encode()
                rows += [(b["anchor"], doc, b["start"], raw[b["start"]:b["stop"]]) for b in blocks]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                    ["anchor", "doc", "start", "text"])

    compared = (docs.join(unclear, "doc", "left")
                .mapInArrow(cut_out, "anchor long, doc long, start int, text binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare_texts, BLOCK))
    return judged.where("anchor IS NULL").select("doc", "start", "stop").union(
        _by_anchor(compared).where("anchor IS NULL").select("doc", "start", "stop"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans without overlaps, in order; touching ones become one."""
    found: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(stop, found[-1][1]))
        else:
            found.append((start, stop))
    return found


def cut_text(raw: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without ``spans``; a character stays if any of its bytes does."""
    kept, at = [], 0
    for start, stop in spans:
        while start < stop and raw[start] & 0xC0 == 0x80:
            start += 1
        while stop > start and stop < len(raw) and raw[stop] & 0xC0 == 0x80:
            stop -= 1
        kept.append(raw[at:start])
        at = stop
    return b"".join([*kept, raw[at:]]).decode()


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (doc, text, ...) with other numbers in ``doc``, in the same order, so that different texts have different ones."""
    digest = F.md5(F.coalesce("text", F.lit("")))
    numbers = with_position(rows.where("doc IS NOT NULL").select("doc", digest.alias("digest")).distinct(),
                            [F.col("doc").asc(), F.col("digest").asc()], "number")
    return (rows.withColumn("digest", digest).withColumnRenamed("doc", "given")
            .join(numbers.withColumnRenamed("doc", "given"), ["given", "digest"], "left")
            .withColumnRenamed("number", "doc").drop("digest"))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and what was cut.

    Adds n_bytes, n_removed, n_spans and kept_sha256 (of the remaining bytes),
    replacing columns of these names.  ``key`` must be an integer.

    Null texts stay null and count as empty.  Texts of fewer than 100 bytes
    and those without a key stay as they are.  Rows that share a key are
    documents of their own if their texts differ; equal ones do not repeat each
    other.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    others = [c for c in docs.columns if c not in {key, text, *added}]
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"),
                       *[F.struct(*others).alias("others")] * bool(others))
    repeated = rows.where("doc IS NOT NULL").groupBy("doc").count().where("count > 1")
    if repeated.isEmpty():
        rows = rows.withColumn("given", F.col("doc"))
    else:
        rows = numbered(rows).checkpoint()
    spans = (repeated_spans(rows).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            cut = []
            for given, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = (given or "").encode()
                gone = merged([(s["start"], s["stop"]) for s in spans or ()])
                digest, at = sha256(), 0
                for a, b in gone:
                    digest.update(raw[at:a])
                    at = b
                digest.update(raw[at:])
                cut.append((given and cut_text(raw, gone), len(raw), sum(b - a for a, b in gone), len(gone),
                            digest.hexdigest()))
            return {c: batch.column(c) for c in kept} | dict(zip(added, map(list, zip(*cut))))
        return work

    joined = rows.join(spans, "doc", "left")
    kept = [c for c in rows.columns if c != "text"]
    schema = StructType([*[joined.schema[c] for c in kept], *StructType.fromDDL(
        "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")])
    return map_portions(joined, "text", schema, start).select(
        F.col("given").alias(key), F.col("text").alias(text), *[F.col("others")[c].alias(c) for c in others], *added[1:])
