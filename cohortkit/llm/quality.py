"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few signs of poor text, such as the share of symbols.
Where each sign starts to count in a stratum is set by the labelled documents
of the other strata.  Its own are the holdout, which decides how strictly the
rules may be applied there: an exact binomial test has to show that few good
documents are lost.
"""

from __future__ import annotations

from collections import Counter
from math import exp, lgamma, log

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir
from cohortkit.llm.arrow import map_portions

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))

# Signs of poor text, each in thousandths.
SIGNS = {
    "symbols": "1000 * n_symbols / greatest(word_chars, 1)",
    "capitals": "1000 * n_capitals / greatest(n_letters, 1)",
    "repeats": "1000 * n_repeat_words / greatest(n_words, 1)",
    "lines": "1000 * n_dup_lines / greatest(n_lines, 1)",
}
FITTED_ON = 4  # if no other stratum can set the signs, one labelled document in so many does, outside the holdout
STEPS = 20  # per unit of strictness
LENIENT = 10  # signs at so many times their start are the first to be tried

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers of COUNTS for one text; only ASCII white space parts words."""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = 0  # end of the words counted so far
        for i, window in enumerate(windows):
            if window in often:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines),
            len(raw) - len(raw.translate(None, CAPITALS)), len(raw) - len(raw.translate(None, LETTERS)))


def at_most(k: int, n: int, rate: float) -> float:
    """Probability of ``k`` or fewer successes in ``n`` trials."""
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(rate) + (n - i) * log(1 - rate)
             for i in range(k + 1))
    return min(1.0, sum(map(exp, terms)))


def sign_start(good: Counter, poor: Counter, cost: float) -> int | None:
    """The value above which a sign counts against a text.

    It is in the middle of the values that set apart the most poor texts, each
    good text above it weighing as much as ``cost`` poor ones.
    """
    gain, best, found = 0.0, 0.0, []
    for value in range(1000, -1, -1):
        if gain > best + 1e-9:
            best, found = gain, []
        if gain and gain >= best - 1e-9:
            found.append(value)
        gain += poor[value] - cost * good[value]
    return (found[0] + found[-1]) // 2 if found else None


def certified(levels: dict[int, int], most_lost: float, error: float) -> int | None:
    """The strictest level that the holdout supports.

    ``levels`` counts good documents by the level at which they are lost.
    Levels are tried from the most lenient on, in that fixed order, until one
    fails, so no correction for their number is needed.
    """
    n, lost, passed = sum(levels.values()), 0, None
    for level in range(LENIENT * STEPS, STEPS - 1, -1):
        lost += levels.get(level, 0)
        if not n or at_most(lost, n, most_lost) > error:
            break
        passed = level
    return passed


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_lost: float = 0.01,
                     error: float = 0.05, cost: float = 20.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict of every document: (key, the counts, base_failed, kept).

    ``labels`` has the document's key and ``quality`` (1 good, 0 poor).
    ``base_failed`` marks texts of fewer than 50 words, and those with over
    half of their words in repeated runs of three.  Of the others, with a
    confidence of 1 - ``error`` over all strata together, at most a share
    ``most_lost`` of each stratum's good documents is rejected.  A stratum
    with too few labelled documents to show this keeps all.

    A null text counts as empty and so fails.  A null stratum is a stratum of
    its own.  Labels that are null, or of unknown documents, are ignored; of
    several labels for one document the lowest holds.  Without labels only the
    base rules reject.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def start():
        def work(batch: pa.RecordBatch) -> dict:
            counts = zip(*[text_counts(t or "") for t in batch.column("text").to_pylist()])
            return {"key": batch.column("key"), "stratum": batch.column("stratum")} | dict(zip(COUNTS, map(list, counts)))
        return work

    kind = dict(docs.dtypes)[key]
    counted = map_portions(
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                    F.col(text).alias("text")),
        "text", f"key {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS), start)
    counted = counted.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    signs = [F.floor(F.expr(e)).cast("int").alias(s) for s, e in SIGNS.items()]
    counted = counted.select("*", *signs).checkpoint()

    known = labels.where("quality IN (0, 1)").groupBy(F.col(key).alias("key")).agg(F.min("quality").alias("quality"))
    labelled = (counted.where("NOT base_failed").join(known, "key")
                .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(FITTED_ON))))
    seen = (labelled.select("stratum", "part", "quality", F.explode(F.create_map(
                *[x for s in SIGNS for x in (F.lit(s), F.col(s))])).alias("sign", "value"))
            .groupBy("stratum", "sign", "value", "quality")
            .agg(F.count("*").alias("n"), F.count(F.when(F.col("part") == 0, 1)).alias("n_fitted")).checkpoint())
    total = {(r["sign"], r["quality"], r["value"]): r["n"] for r in  # at most 1001 values a sign
             seen.groupBy("sign", "quality", "value").agg(F.sum("n").alias("n")).collect()}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        places = list(zip(rows["sign"], rows["quality"], rows["value"]))
        others = Counter(total)
        others.subtract(dict(zip(places, rows["n"])))
        for split, counts in ((False, others), (True, Counter(dict(zip(places, rows["n_fitted"]))))):
            starts = {s: sign_start(*(Counter({v: counts[s, q, v] for v in range(1001)}) for q in (1, 0)), cost)
                      for s in SIGNS}
            if any(x is not None for x in starts.values()):
                break
        return pd.DataFrame({"stratum": rows["stratum"][:1], "split": [split]}
                            | {f"{s}_start": pd.array([x], "Int32") for s, x in starts.items()})

    fitted = seen.groupBy("stratum").applyInPandas(
        fit, "stratum string, split boolean, " + ", ".join(f"{s}_start int" for s in SIGNS)).checkpoint()
    # How many times its start the strongest sign reaches, in steps; below STEPS nothing speaks against the text.
    level = F.greatest(F.lit(0), F.lit(0), *[F.floor(F.col(s) * STEPS / (F.col(f"{s}_start") + 1)) for s in SIGNS])
    level = F.least(level, F.lit(LENIENT * STEPS)).cast("int")

    strata = counted.select("stratum").distinct().count()
    share = error / max(strata, 1)

    def certify(rows: pd.DataFrame) -> pd.DataFrame:
        found = certified(dict(zip(rows["level"], rows["n"])), most_lost, share)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "strictest": [found or LENIENT * STEPS + 1]})

    strictest = (labelled.where("quality = 1").join(F.broadcast(fitted), "stratum").where("part > 0 OR NOT split").groupBy("stratum", level.alias("level"))
                 .agg(F.count("*").alias("n"))
                 .groupBy("stratum").applyInPandas(certify, "stratum string, strictest int"))
    return counted.join(F.broadcast(fitted.join(strictest, "stratum")), "stratum", "left").select(
        F.col("key").alias(key), *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.col("strictest").isNull() | (level < F.col("strictest")))).alias("kept"))
