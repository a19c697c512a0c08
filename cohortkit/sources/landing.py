"""Raw landing exports: plain and gzipped CSV files and tar-gzipped CSV archives.

The exports arrive as files (path, modification_time, length, content).
Spark's CSV reader cannot open a tar member, so the only Python step is the
unpacking: ``mapInPandas`` decompresses each file on an executor and streams
its CSV records out in bounded batches, together with one report row per
file.  Field splitting, null tokens and typing are then done by Spark
(``from_csv`` and casts), in the JVM.
"""

from __future__ import annotations

import csv
import gzip
import io
import posixpath
import sys
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, islice
from typing import TextIO

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field texts read as missing values.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"]

CONSUMER_PREFIX = "landing/consumer/"
ASSIGNMENT_PREFIX = "landing/ab_test/"

UNPACKED_SCHEMA = ("path string, kind string, format string, status string, member string, "
                   "members array<string>, header array<string>, record_no bigint, record string")

_BATCH_RECORDS = 50_000
_CHARACTERS = 1_000_000  # read at a time to see that a file is sound


def file_format(path: str) -> str | None:
    """Reader chosen by suffix: ``csv``, ``csv_gz`` or ``tar_csv``."""
    if path.endswith(".csv.gz"):
        return "csv_gz"
    if path.endswith(".tar.gz"):
        return "tar_csv"
    if path.endswith(".csv"):
        return "csv"
    return None


def visible_members(tar: tarfile.TarFile) -> list[tarfile.TarInfo]:
    """Regular files whose base name does not start with ``._``."""
    return [m for m in tar.getmembers()
            if m.isfile() and not posixpath.basename(m.name).startswith("._")]


def split_records(lines: Iterable[str]) -> Iterator[str]:
    """CSV records of physical lines, joined while a quoted field spans a line
    break."""
    pending: list[str] = []
    quotes = 0
    for line in lines:
        pending.append(line.removesuffix("\n").removesuffix("\r"))
        quotes += line.count('"')
        if quotes % 2 == 0:
            yield "\n".join(pending)
            pending, quotes = [], 0
    if pending:
        yield "\n".join(pending)


def _header_names(record: str) -> list[str]:
    return next(csv.reader([record]))


@contextmanager
def _opened(content: bytes, fmt: str, member: str | None) -> Iterator[TextIO]:
    """The CSV text of a file, decompressed as it is read."""
    with ExitStack() as stack:
        raw = io.BytesIO(content)
        if fmt == "csv_gz":
            raw = stack.enter_context(gzip.GzipFile(fileobj=raw))
        elif fmt == "tar_csv":
            raw = stack.enter_context(tarfile.open(fileobj=raw, mode="r:gz")).extractfile(member)
        yield stack.enter_context(io.TextIOWrapper(raw, encoding="utf-8", newline="\n"))


def _inspect(content: bytes, fmt: str | None) -> tuple[str, str | None, list[str]]:
    """(status, member, visible members) of one file, which is read to its end,
    so that a damaged one gives no records at all."""
    members: list[str] = []
    if fmt is None or not content:
        return "error", None, members
    try:
        if fmt == "tar_csv":
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                members = [m.name for m in visible_members(tar)]
            if len(members) != 1:
                return "error", None, members
        member = members[0] if members else None
        with _opened(content, fmt, member) as text:
            while text.read(_CHARACTERS):
                pass
        return "ok", member, members
    except (OSError, EOFError, zlib.error, tarfile.TarError, UnicodeDecodeError):
        return "error", None, []


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "kind", "format", "status", "member", "members", "header",
            "record_no", "record"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            fmt = file_format(path)
            content = bytes(content) if content is not None else b""
            status, member, members = _inspect(content, fmt)
            if status != "ok":
                yield pd.DataFrame([[path, "file", fmt, status, member, members, None, None, None]], columns=cols)
                continue
            with _opened(content, fmt, member) as text:
                records = split_records(text)
                first = next(records, None)
                header = _header_names(first) if first is not None else []
                yield pd.DataFrame([[path, "file", fmt, status, member, members, header, None, None]], columns=cols)
                for start in count(1, _BATCH_RECORDS):
                    chunk = [[path, "record", fmt, status, member, None, None, n, record]
                             for n, record in enumerate(islice(records, _BATCH_RECORDS), start)]
                    if not chunk:
                        break
                    yield pd.DataFrame(chunk, columns=cols)


def unpack_landing(files: DataFrame) -> DataFrame:
    """Decompress every landing file on the executors.

    Returns one ``kind = 'file'`` row per file (format, status, visible
    archive members, parsed header) and one ``kind = 'record'`` row per CSV
    data record (1-based ``record_no`` after the header).  Each file is
    handled by one task, the same as Spark's own reader does for a gzip
    file.  It is decompressed as a stream, once to see that it is sound and
    once for its records, which leave in batches; so beside the file as it
    came only a batch is held.
    """
    # Ship this module's helpers with the function, so executors need no
    # installed copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("path", "content").mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def file_report(unpacked: DataFrame) -> DataFrame:
    """Per file: path, format, status, visible members and header names."""
    return (unpacked.where(F.col("kind") == "file")
            .select("path", "format", "status", "member", "members",
                    F.when(F.col("status") == "ok", F.col("header")).alias("column_names")))


def _null_token(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def csv_fields(records: DataFrame, report: DataFrame, columns: list[str]) -> DataFrame:
    """Split CSV records into the text columns ``columns``, matched by name
    to each file's own header.

    Spark's ``from_csv`` splits the fields (double quotes, doubled quotes
    inside) once per record; null tokens become nulls; a column missing from
    a file's header is null.  The per-file headers are a one-row-per-file
    table joined to the records; the widest header sets how many fields are
    split (a one-number aggregate over the file report).
    """
    widest = report.agg(F.max(F.size("column_names"))).first()[0]
    width = max(int(widest or 0), 1)
    schema = ", ".join(f"`_c{i}` string" for i in range(width))
    parsed = F.from_csv(F.col("record"), schema,
                        {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                         "nullValue": "\u0000", "emptyValue": ""})
    headers = report.select("path", F.col("column_names").alias("_header"))
    with_header = (records.join(headers, "path")
                   .withColumn("_parsed", parsed)
                   .withColumn("_fields", F.array(*[F.col(f"_parsed._c{i}") for i in range(width)])))
    out = []
    for name in columns:
        idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        value = F.when(idx > 0, F.element_at(F.col("_fields"), idx))
        out.append(_null_token(value).alias(name))
    return with_header.select("path", "record_no", *out)


def records_under(unpacked: DataFrame, prefix: str, formats: tuple[str, ...]) -> DataFrame:
    """Data records of files under ``prefix`` whose format is in ``formats``."""
    return unpacked.where((F.col("kind") == "record") & F.col("path").startswith(prefix)
                          & F.col("format").isin(*formats))


def read_consumer_exports(unpacked: DataFrame,
                          columns: list[str] | None = None) -> DataFrame:
    """Typed consumer rows of every ``landing/consumer/`` CSV or gzipped CSV.

    ``active`` is True/False text; ``created_at`` is ISO-8601 UTC; phone
    fields stay text so leading zeros survive.
    """
    columns = columns or ["customer_id", "language", "created_at", "active", "customer_name",
                          "customer_phone_area", "customer_phone_number"]
    text = csv_fields(records_under(unpacked, CONSUMER_PREFIX, ("csv", "csv_gz")),
                      file_report(unpacked), columns)
    typed = []
    for name in columns:
        c = F.col(name)
        if name == "created_at":
            c = F.try_to_timestamp(c)
        elif name == "active":
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        typed.append(c.alias(name))
    return text.select(*typed)


def read_assignment_archives(unpacked: DataFrame) -> DataFrame:
    """(customer_id, is_target) rows of the accepted ``landing/ab_test/`` archives."""
    return csv_fields(records_under(unpacked, ASSIGNMENT_PREFIX, ("tar_csv",)),
                      file_report(unpacked), ["customer_id", "is_target"]
                      ).select("customer_id", "is_target")


def rejected_archives(unpacked: DataFrame) -> DataFrame:
    """Archives under ``landing/ab_test/`` with zero or several visible members."""
    return (file_report(unpacked)
            .where(F.col("path").startswith(ASSIGNMENT_PREFIX) & (F.col("format") == "tar_csv")
                   & (F.col("status") == "error"))
            .select("path", F.col("members").alias("visible_members")))


def rejected_exports(unpacked: DataFrame) -> DataFrame:
    """Consumer exports, plain or gzipped, that are empty or damaged."""
    return (file_report(unpacked)
            .where(F.col("path").startswith(CONSUMER_PREFIX) & F.col("format").isin("csv", "csv_gz")
                   & (F.col("status") == "error"))
            .select("path", "format"))


def scan_auto(unpacked: DataFrame) -> DataFrame:
    """One row per landing file: format, status, data rows and header names."""
    counts = (unpacked.where(F.col("kind") == "record")
              .groupBy("path").agg(F.count(F.lit(1)).alias("_rows")))
    report = file_report(unpacked)
    ok = F.col("status") == "ok"
    return (report.join(counts, "path", "left")
            .select("path", "format", "status",
                    F.when(ok, F.coalesce(F.col("_rows"), F.lit(0).cast("bigint"))).alias("data_rows"),
                    "column_names"))
