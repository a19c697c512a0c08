"""Count the tokens of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.arrow import map_portions
from cohortkit.llm.bpe import Encoder, MergeTable


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file of the byte-level BPE
    kind.  It is read once, where the job is started.  Nothing is added around
    a text, nothing is cut off, and special tokens named inside a text count
    as one token each.

    A null text counts as empty: 0 bytes and 0 tokens.  Repeated rows are
    counted each, other columns are ignored, and an empty table gives an
    empty result.
    """
    table = MergeTable(vocabulary)

    def start():
        encoder = Encoder(table)

        def work(batch: pa.RecordBatch) -> dict:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            return {"key": batch.column("key"),
                    "n_bytes": pc.binary_length(batch.column("text")).cast("int64").fill_null(0),
                    "n_tokens": [len(ids) // 4 for ids in encoder.encode(texts)]}
        return work

    kind = dict(docs.dtypes)[key]
    counted = map_portions(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text",
                           f"key {kind}, n_bytes long, n_tokens long", start)
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
