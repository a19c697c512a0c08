"""The training-data operators applied to stored tables, with production settings.

Each function takes ``(spark, tables_dir)`` and returns one row per document
or page, mostly numbers and digests, by which results can be compared without
moving the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.alignment import align_tokens
from cohortkit.llm.bpe import MergeTable
from cohortkit.llm.chat import format_conversations, masked_texts, read_turns
from cohortkit.llm.decontamination import contamination
from cohortkit.llm.html_text import extract_text
from cohortkit.llm.infilling import fill_in_middle, restored
from cohortkit.llm.language_model import score_documents
from cohortkit.llm.packing import cut_documents, pack
from cohortkit.llm.personal_data import find_personal_data
from cohortkit.llm.quality import quality_verdicts
from cohortkit.llm.repeats import cut_repeats
from cohortkit.llm.sharding import place
from cohortkit.llm.simhash import near_duplicates
from cohortkit.llm.token_counts import count_tokens
from cohortkit.sources.tables import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]


def vocabulary() -> str:
    """The tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"), vocabulary())


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, and its length."""
    return (extract_text(read_table(spark, root, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, beside one from word counts alone."""
    return score_documents(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, with its size in bytes for checking the balance."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return place(docs.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")),
                 SHARDS, ["doc_id"])


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return (quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that occur earlier in the corpus, and a digest of the others."""
    return cut_repeats(read_table(spark, root, "documents", ["doc_id", "text"])).drop("text")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and a digest of the items' ids."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 2048 tokens."""
    return pack(cut_documents(read_table(spark, root, "documents"), vocabulary()))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what strict patterns find, and all spans."""
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, root, "documents"), vocabulary(), pieces)


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and digest what can be read back from the result.

    One digest covers all turns, the other the text under the loss mask.
    """
    pieces = MergeTable(vocabulary()).pieces

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, formatted, tokens, loss in zip(*[c.to_pylist() for c in batch.columns]):
                told = read_turns(formatted)
                learnt = "".join(masked_texts(np.array(tokens), np.array(loss, bool), pieces))
                rows.append((conv_id, len(told), sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest(),
                             len(learnt), sha256(learnt.encode()).hexdigest(), len(formatted)))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return format_conversations(turns, vocabulary()).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
