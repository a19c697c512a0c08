"""Landing exports built in the test: the same CSV plain and gzipped, tar
archives with hidden, missing or extra members, quoting and null tokens.

All ids, names and labels are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.audience import build_audience
from cohortkit.sources import landing as LD

HEADER = "customer_id,language,created_at,active,customer_name,customer_phone_area,customer_phone_number\n"
CONSUMER_CSV = HEADER + (
    'c1,pt-br,2019-01-21T03:56:16.000Z,True,Ana Souza,017,0949\n'
    'c2,NA,2019-01-23T15:15:11.000Z,False,"Silva, Joao",31,101\n'
    'c3,,null,NaN,"Rira ""Vici""",#N/A,None\n'
    'c1,pt-br,2019-01-21T03:56:16.000Z,True,Ana Souza,017,0949\n'
)
ASSIGN_CSV = "customer_id,is_target\nc1,control\n,target\nc9,target\nc2,N/A\n"


def _tar(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _files(spark):
    t = dt.datetime(2019, 2, 1)
    files = {
        "landing/consumer/a.csv": CONSUMER_CSV.encode(),
        "landing/consumer/b.csv.gz": gzip.compress(CONSUMER_CSV.encode()),
        "landing/consumer/_SUCCESS-1": b"",
        "landing/ab_test/ok.tar.gz": _tar({"x.csv": ASSIGN_CSV.encode(), "._x.csv": b"\x00\x05"}),
        "landing/ab_test/none.tar.gz": _tar({"._x.csv": b"\x00"}),
        "landing/ab_test/two.tar.gz": _tar({"x.csv": b"customer_id,is_target\n",
                                            "y.csv": b"customer_id,is_target\n"}),
        "landing/other/readme.txt": b"hello",
    }
    rows = [(p, t, len(b), bytearray(b)) for p, b in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def unpacked(spark):
    return LD.unpack_landing(_files(spark)).cache()


def test_plain_and_gzip_give_the_same_rows(unpacked):
    rows = LD.read_consumer_exports(unpacked)
    plain = sorted(map(tuple, rows.where(F.lit(True)).collect()))
    assert len(plain) == 8
    from collections import Counter
    counts = Counter(plain)
    assert all(v % 2 == 0 for v in counts.values())
    by_id = {r[0]: r for r in plain}
    assert by_id["c1"][1:] == ("pt-br", dt.datetime(2019, 1, 21, 3, 56, 16), True, "Ana Souza", "017", "0949")
    assert by_id["c2"][1] is None and by_id["c2"][3] is False and by_id["c2"][4] == "Silva, Joao"
    assert by_id["c3"][1:] == (None, None, None, 'Rira "Vici"', None, None)


def test_archives(unpacked):
    got = sorted(map(tuple, LD.read_assignment_archives(unpacked).collect()), key=repr)
    assert got == sorted([("c1", "control"), (None, "target"), ("c9", "target"), ("c2", None)], key=repr)
    rejected = {r.path: sorted(r.visible_members) for r in LD.rejected_archives(unpacked).collect()}
    assert rejected == {"landing/ab_test/none.tar.gz": [],
                        "landing/ab_test/two.tar.gz": ["x.csv", "y.csv"]}


def test_scan_auto(unpacked):
    got = {r.path: (r.format, r.status, r.data_rows, r.column_names and len(r.column_names))
           for r in LD.scan_auto(unpacked).collect()}
    assert got == {
        "landing/consumer/a.csv": ("csv", "ok", 4, 7),
        "landing/consumer/b.csv.gz": ("csv_gz", "ok", 4, 7),
        "landing/consumer/_SUCCESS-1": (None, "error", None, None),
        "landing/ab_test/ok.tar.gz": ("tar_csv", "ok", 4, 2),
        "landing/ab_test/none.tar.gz": ("tar_csv", "error", None, None),
        "landing/ab_test/two.tar.gz": ("tar_csv", "error", None, None),
        "landing/other/readme.txt": (None, "error", None, None),
    }


def test_audience_from_exports(unpacked):
    consumers = LD.read_consumer_exports(unpacked).select("customer_id", "active", "created_at")
    audience = build_audience(consumers, LD.read_assignment_archives(unpacked))
    got = sorted((r.customer_id, r.is_target) for r in audience.collect())
    # c1 appears twice in each consumer file (4 rows) and once in the archive.
    assert got.count(("c1", "control")) == 4
    assert ("c9", "target") in got and got.count(("c2", None)) == 2
    assert sum(1 for r in got if r[0] == "c3") == 2


def test_split_records_keeps_quoted_line_breaks():
    text = 'a,b\n1,"x\ny"\n2,z\n'
    assert list(LD.split_records(io.StringIO(text, newline="\n"))) == ["a,b", '1,"x\ny"', "2,z"]


def test_damaged_files_give_no_records_and_are_reported(spark):
    """Files cut off on the way, made up for the test."""
    text = ("customer_id,active\n" + "".join(f"c{i},True\n" for i in range(20_000))).encode()
    packed = gzip.compress(text)
    files = {"landing/consumer/cut.csv.gz": packed[:-200], "landing/consumer/odd.csv": text + b"\xff\xfe",
             "landing/consumer/whole.csv.gz": packed, "landing/consumer/empty.csv": b""}
    unpacked = LD.unpack_landing(spark.createDataFrame(list(files.items()), "path string, content binary"))
    assert LD.read_consumer_exports(unpacked).count() == 20_000
    assert sorted(r.path for r in LD.rejected_exports(unpacked).collect()) == [
        "landing/consumer/cut.csv.gz", "landing/consumer/empty.csv", "landing/consumer/odd.csv"]
