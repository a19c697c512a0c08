"""File readers: the same CSV plain and gzipped, and JSON-lines files with a
broken and a blank line.  All rows are made up for the test."""

from __future__ import annotations

import gzip
import os

import pytest

from cohortkit.sources.files import read_csv_files, read_feed_declared, read_feed_lenient

CSV = 'customer_id,created_at,active,name\nc1,2019-01-02T03:04:05.000Z,True,"A, B"\nc2,NA,False,""\n'


def test_csv_plain_and_gzip(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/plain")
    os.makedirs(f"{scratch_dir}/gz")
    with open(f"{scratch_dir}/plain/a.csv", "w") as fh:
        fh.write(CSV)
    with gzip.open(f"{scratch_dir}/gz/a.csv.gz", "wt") as fh:
        fh.write(CSV)
    types = {"created_at": "timestamp", "active": "boolean"}
    plain = sorted(map(tuple, read_csv_files(spark, f"{scratch_dir}/plain", types).collect()), key=repr)
    gz = sorted(map(tuple, read_csv_files(spark, f"{scratch_dir}/gz", types).collect()), key=repr)
    assert plain == gz
    assert plain[1][0] == "c2" and plain[1][1] is None and plain[1][2] is False and plain[1][3] is None
    assert plain[0][3] == "A, B"


def test_feed_files(spark, scratch_dir):
    with open(f"{scratch_dir}/f.json", "w") as fh:
        fh.write('{"order_id": "o1", "customer_id": "c1", "order_total_amount": 3}\n')
        fh.write('\n{"order_id": "o2", "custo\n')
        fh.write('{"order_id": "o3", "customer_id": "c2", "order_total_amount": "4"}\n')
    rows = read_feed_lenient(spark, f"{scratch_dir}/f.json").collect()
    assert sorted((r.order_id, r.order_total_amount) for r in rows) == [("o1", 3.0), ("o3", None)]
    assert read_feed_declared(spark, f"{scratch_dir}/f.json").count() == 3
    with pytest.raises(Exception):
        read_feed_declared(spark, f"{scratch_dir}/f.json", strict=True).collect()
