"""Prepare a document corpus for language-model training.

Documents of poor quality go, one of each group of near-duplicates stays,
repeated passages are cut out, documents with benchmark passages go, and the
rest is packed into training sequences.  Every row is a document of its own,
also where a doc_id is missing or repeated.

    spark-submit --py-files cohortkit.zip corpus_pipeline.py TABLES_FOLDER

Every stage is written as Parquet below ``spark.checkpoint.dir`` and read
again by the next, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import sys

from cohortkit.config import build_session, ensure_checkpoint_dir, run_dir
from cohortkit.llm.decontamination import contamination
from cohortkit.llm.packing import cut_documents, pack
from cohortkit.llm.quality import quality_verdicts
from cohortkit.llm.queries import vocabulary
from cohortkit.llm.repeats import cut_repeats
from cohortkit.llm.simhash import near_duplicates
from cohortkit.sources.tables import read_table, write_parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


ROW = "_row"


def tell_rows_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a whole number for each row: its doc_id, unless one is missing or repeated."""
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality rules keep; labels hold for all rows with their doc_id."""
    rows = tell_rows_apart(docs)
    labels = read_table(spark, root, "labels").join(rows.select("doc_id", ROW), "doc_id")
    kept = quality_verdicts(rows, labels, key=ROW).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates; other documents stay, whatever their doc_id."""
    rows = tell_rows_apart(docs)
    first = near_duplicates(rows, key=ROW).where(f"{ROW} = component_id").select(ROW)
    return rows.join(first, ROW, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages that occur earlier; ``n_chars`` is brought up to date."""
    cut = cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without a benchmark passage."""
    rows = tell_rows_apart(docs)
    hit = contamination(rows, read_table(spark, root, "benchmark"), key=ROW).where("contaminated").select(ROW)
    return rows.join(hit, ROW, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack(cut_documents(docs, vocabulary()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, root), f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).show()
