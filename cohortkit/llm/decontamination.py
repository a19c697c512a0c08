"""Find passages of benchmark items in documents, by winnowed fingerprints.

Of the hashes of short word runs, the least in each sliding window is kept.
Two texts that share a whole window also share its least hash, so a join of
the kept hashes finds every document with a long enough shared passage.  The
shared hashes are then extended word by word to the exact passages.

All steps are DataFrame and SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir, run_dir

_OTHERS = "".join(chr(i) for i in range(128) if chr(i) not in string.ascii_letters + string.digits)


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), _OTHERS + string.ascii_uppercase,
                        " " * len(_OTHERS) + string.ascii_lowercase)
    return F.array_remove(F.split(plain, " "), "")


def _bound(value: str, name: str, result: str) -> str:
    """SQL for ``result`` with ``name`` computed once, not again for each element of an array."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _run_hashes(size: int) -> str:
    """SQL: hashes of all runs of ``size`` of the words ``w``, in order."""
    following = "".join(f", w[i + {j}]" for j in range(1, size))
    return f"transform(slice(w, 1, greatest(size(w) - {size - 1}, 0)), (v, i) -> xxhash64(v{following}))"


def _kept_hashes(window: int, size: int) -> str:
    """SQL: the distinct least hashes of all windows of ``window`` of the words ``w``."""
    span = window - size + 1
    if span == 1:
        return f"array_distinct({_run_hashes(size)})"
    following = "".join(f", h[i + {j}]" for j in range(1, span))
    least = f"array_distinct(transform(slice(h, 1, greatest(size(h) - {span - 1}, 0)), (v, i) -> least(v{following})))"
    return _bound(_run_hashes(size), "h", least)


def _runs_of(sizes: list[int], size: str) -> str:
    """SQL: hashes of the runs of the words ``w``, whose length is one of ``sizes`` and stands in ``size``."""
    return f"CASE {size} {' '.join(f'WHEN {n} THEN {_run_hashes(n)}' for n in sizes)} END"


def _placed(rows: DataFrame, name: str, sizes: list[int]) -> DataFrame:
    """(name, name_at, hash) of all runs of ``run`` words."""
    return rows.select(name, F.posexplode(F.expr(_bound("words", "w", _runs_of(sizes, "run")))).alias(f"{name}_at", "hash"))


def _passages(kept: DataFrame, docs: DataFrame, items: DataFrame, window: int, size: int) -> DataFrame:
    """(doc, item, start, stop) of every passage of a document that is made of windows of an item.

    ``kept`` has the kept hashes of each document, for items of at least
    ``window`` words.  Shorter items, all lengths at once, take one more
    reading of the texts.
    """
    lengths = items.where(F.col("span") < window).select("span").distinct().collect()  # fewer than ``window``
    shorter = sorted(r["span"] for r in lengths)
    sizes = sorted({size, *shorter})
    items = items.withColumn("run", F.when(F.col("span") < window, F.col("span")).otherwise(size))
    kept_of_item = f"CASE WHEN span = {window} THEN {_kept_hashes(window, size)} ELSE {_runs_of(sizes, 'run')} END"
    prints = items.select("item", F.explode(F.expr(_bound("words", "w", kept_of_item))).alias("hash"))

    found = kept.select("doc", F.explode("hashes").alias("hash"))
    if shorter:
        runs = docs.select("doc", words(F.col("text")).alias("words")).select(
            "doc", "words", F.explode(F.array(*map(F.lit, shorter))).alias("run"))
        found = found.union(_placed(runs, "doc", shorter).select("doc", "hash"))
    # Stored, so that Spark knows its size and moves no texts if it is small.
    touched = run_dir(docs.sparkSession, "touched_documents")
    found.join(prints.select("hash").distinct(), "hash").select("doc").distinct().write.parquet(touched)
    near = docs.join(docs.sparkSession.read.parquet(touched), "doc").select(
        "doc", words(F.col("text")).alias("words")).checkpoint()

    in_docs = _placed(near.withColumn("run", F.explode(F.array(*map(F.lit, sizes)))), "doc", sizes)
    shifts = (in_docs.join(_placed(items, "item", sizes).join(prints, ["item", "hash"]), "hash")
              .select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())
    both = (shifts.join(near, "doc").join(items.select("item", "span", F.col("words").alias("wanted")), "item")
            .select("doc", "item", "shift", "span", "wanted",
                    # the document's words beside those of the item
                    F.greatest(-F.col("shift"), F.lit(0)).alias("skipped"),
                    F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.size("wanted")).alias("found")))
    starts = ("filter(sequence(0, size(wanted) - span), s -> s >= skipped "
              "AND slice(wanted, s + 1, span) = slice(found, s - skipped + 1, span))")
    # Windows that follow each other are one passage, from the first one's start to the last one's end.
    firsts = "filter(s, (x, i) -> i = 0 OR s[greatest(i - 1, 0)] < x - 1)"
    lasts = "filter(s, (x, i) -> i = size(s) - 1 OR s[least(i + 1, size(s) - 1)] > x + 1)"
    merged = _bound(starts, "s", f"arrays_zip({firsts}, {lasts})")
    return (both.select("doc", "item", "shift", "span", F.explode(F.expr(merged)).alias("at"))
            .select("doc", "item", (F.col("at")["0"] + F.col("shift")).alias("start"),
                    (F.col("at")["1"] + F.col("shift") + F.col("span")).alias("stop")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """What each document shares with ``benchmark`` (item_id, text).

    Returns (key, n_words, n_hit, n_items, item_ids, contaminated).  A word is
    hit if it lies in ``window`` consecutive words that an item has too.
    Items of fewer words must occur whole; items without words never occur.

    Null texts have no words.  Repeated items count once; items with a null id
    hit words but are in no list.  Keys may be null or repeated: every row is
    judged by its own text.  Other columns are ignored, and empty tables give
    no hits or no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows are joined by a digest of key and text, as keys can be null or repeated; rows that share it have equal hits.
    digest = F.unhex(F.md5(F.concat_ws(" ", F.md5(F.coalesce(text, F.lit(""))), F.col(key).cast("string"))))
    docs = docs.select(F.col(key).alias("key"), digest.alias("doc"), F.col(text).alias("text"))
    items = (benchmark.select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
             .withColumn("span", F.least(F.size("words"), F.lit(window))).withColumn("item", F.monotonically_increasing_id()).checkpoint())
    size = (window + 1) // 2
    kept = docs.select("key", "doc", words(F.col("text")).alias("words")).select("key", "doc", F.expr(_bound(
        "words", "w", f"struct(size(w) AS n_words, {_kept_hashes(window, size)} AS hashes)")).alias("made")
    ).select("key", "doc", "made.*").checkpoint()
    passages = _passages(kept, docs, items, window, size)
    # Passages can overlap: each adds the words beyond the end of those before it.
    covered = F.expr("aggregate(array_sort(passages), struct(0L AS n, 0 AS past), (a, p) -> struct("
                     "a.n + greatest(p.stop - greatest(p.start, a.past), 0) AS n, greatest(a.past, p.stop) AS past), a -> a.n)")
    hits = (passages.join(items.select("item", "item_id"), "item").groupBy("doc")
            .agg(F.collect_set(F.struct("start", "stop")).alias("passages"),
                 F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
            .select("doc", covered.alias("n_hit"), "item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return kept.join(hits, "doc", "left").select(
        F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"), item_ids.alias("item_ids"), (n_hit > 0).alias("contaminated"))
