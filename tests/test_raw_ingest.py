"""Whole ingest from raw sources, end to end, on landing files and feed lines
built in the test.  All ids and values are made up for the test."""

from __future__ import annotations

import json
from collections import Counter

from cohortkit.jobs import ingest
from test_landing import _files


def _line(order_id, customer):
    return json.dumps({"order_id": order_id, "customer_id": customer, "merchant_id": "m1",
                       "order_created_at": "2019-01-25T10:00:00.000Z",
                       "order_total_amount": 12.5, "cpf": "00000000000"})


def test_ingest_from_raw_sources(spark, scratch_dir):
    _files(spark).write.parquet(f"{scratch_dir}/landing_files.parquet")
    lines = [("f1.json", 1, _line("o1", "c1")), ("f1.json", 2, _line("o2", "c2")),
             ("f1.json", 3, _line("o3", "c9")), ("f1.json", 4, _line("o4", "zz")),
             ("f1.json", 5, "{broken")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string") \
        .write.parquet(f"{scratch_dir}/order_feed.parquet")
    got = ingest.ingest_from_raw_sources(spark, scratch_dir)
    assert got.columns == ["customer_id", "is_target", "active", "created_at", "order_id",
                           "merchant_id", "order_created_at", "order_total_amount",
                           "ingestion_date"]
    pairs = Counter((r.order_id, r.customer_id, r.is_target) for r in got.collect())
    # c1 has four register rows (twice in each of two files) and one arm; c2 has
    # two register rows and a missing label; c9 is assigned but not registered.
    assert pairs == Counter({("o1", "c1", "control"): 4, ("o2", "c2", None): 2})
