"""The JSON-lines order feed: validation, typed parsing and load checks.

The feed arrives as lines of JSON order records, kept as a table of
(file_name, line_no, line).  Everything here is built-in Spark SQL: a line is
checked and parsed once by the JVM (``try_parse_json`` into a variant), and
each field keeps its value only when the JSON value has the expected type, so
an amount written as quoted text becomes null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The order record's fields and their types; coupon_code is an optional extra.
FEED_FIELDS: list[tuple[str, str]] = [
    ("order_id", "string"), ("customer_id", "string"), ("merchant_id", "string"),
    ("order_created_at", "string"), ("order_total_amount", "double"),
    ("order_scheduled", "boolean"), ("order_scheduled_date", "string"),
    ("origin_platform", "string"), ("cpf", "string"), ("customer_name", "string"),
    ("delivery_address_city", "string"), ("delivery_address_country", "string"),
    ("delivery_address_district", "string"), ("delivery_address_external_id", "bigint"),
    ("delivery_address_latitude", "double"), ("delivery_address_longitude", "double"),
    ("delivery_address_state", "string"), ("delivery_address_zip_code", "string"),
    ("items", "string"), ("merchant_latitude", "double"), ("merchant_longitude", "double"),
    ("merchant_timezone", "string"), ("coupon_code", "string"),
]
FEED_COLUMNS = ["file_name", "line_no"] + [n for n, _ in FEED_FIELDS]

# The fields a declared-schema read keeps.
DECLARED_FIELDS: list[tuple[str, str]] = [
    ("order_id", "string"), ("customer_id", "string"), ("merchant_id", "string"),
    ("order_created_at", "string"), ("order_total_amount", "double"),
]
DECLARED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in DECLARED_FIELDS)

LINE = "line"
AS_TEXT = "text"  # type of a field that takes any JSON value, as text


def is_blank(line: Column | None = None) -> Column:
    """Empty or only white space."""
    return F.regexp_like(F.coalesce(line if line is not None else F.col(LINE), F.lit("")),
                         F.lit(r"^\s*$"))


# The parsed line, in the frames that with_record() returns.
RECORD = "_record"

# Lets a JSON object repeat a key; the last value holds.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _record(line: Column) -> Column:
    """An array with the parsed line if it is exactly one JSON object (white
    space around it allowed), else an array without it.

    The line is parsed in an array, followed by its own hash.  The hash is
    found in second place only if the line is exactly one JSON value.
    """
    mark = F.xxhash64(line)
    parsed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))

    def one_object(v: Column) -> Column:
        return ((F.try_variant_get(v, "$[1]", "bigint") == mark)
                & F.schema_of_variant(F.variant_get(v, "$[0]", "variant")).startswith("OBJECT"))

    return F.filter(F.array(parsed), one_object)


def with_record(lines: DataFrame, keep_others: bool = False) -> DataFrame:
    """The lines that are exactly one JSON object, each parsed once, for
    :func:`typed_fields` and :func:`json_field` to read.

    With ``keep_others`` the other lines stay too, with a null record.  Of a
    key that an object repeats the last value holds, which is a setting of
    the session.
    """
    lines.sparkSession.conf.set(REPEATED_KEYS, "true")
    explode = F.explode_outer if keep_others else F.explode
    return lines.select("*", explode(_record(F.col(LINE))).alias(RECORD))


def json_field(name: str) -> Column:
    """One top-level field of the record as text, whatever its JSON type; null
    when it is missing or a JSON null."""
    return F.try_variant_get(F.col(RECORD), f"$[0].{name}", "string")


def _typed(name: str, dtype: str) -> Column:
    if dtype == AS_TEXT:
        return json_field(name).alias(name)
    path = f"$[0].{name}"
    kind = F.schema_of_variant(F.variant_get(F.col(RECORD), path, "variant"))
    if dtype == "string":
        ok = kind == F.lit("STRING")
    elif dtype == "boolean":
        ok = kind == F.lit("BOOLEAN")
    elif dtype == "bigint":
        ok = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    else:
        ok = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | \
            kind.startswith("DECIMAL")
    return F.when(ok, F.try_variant_get(F.col(RECORD), path, dtype)).alias(name)


def typed_fields(fields: list[tuple[str, str]] = FEED_FIELDS) -> list[Column]:
    """One column per field of the record: its value when the JSON value has
    the field's type, else null (missing key, JSON null, or another JSON
    type).  A field of type ``AS_TEXT`` takes any value, as text."""
    return [_typed(n, t) for n, t in fields]


def parse_lenient(lines: DataFrame, fields: list[tuple[str, str]] = FEED_FIELDS) -> DataFrame:
    """One typed row per line that is exactly one JSON object; blank and
    malformed lines are skipped."""
    return with_record(lines).select("file_name", "line_no", *typed_fields(fields))


def strict_file_report(lines: DataFrame) -> DataFrame:
    """Feed files with a line that is not exactly one JSON object, with the
    first offending line number.  A grouped aggregate per file."""
    return (with_record(lines, keep_others=True).where(F.col(RECORD).isNull())
            .groupBy("file_name").agg(F.min("line_no").alias("first_bad_line"),
                                      F.count(F.lit(1)).alias("bad_lines")))


def parse_accepted(lines: DataFrame, report: DataFrame,
                   fields: list[tuple[str, str]] = FEED_FIELDS) -> DataFrame:
    """Typed rows of the files that are not in ``report``."""
    return parse_lenient(lines.join(report.select("file_name"), "file_name", "left_anti"), fields)


def parse_strict(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the files whose every line is exactly one JSON object,
    and the report of the rejected files."""
    report = strict_file_report(lines)
    return parse_accepted(lines, report), report


def parse_declared(lines: DataFrame,
                   fields: list[tuple[str, str]] = DECLARED_FIELDS) -> DataFrame:
    """Read non-blank lines against declared (name, type) fields, with no
    inference pass.

    A line that is not a JSON object gives a row of nulls.  A text field takes
    any value as its JSON text; another mistyped value is null in its column
    only.
    """
    as_declared = [(name, AS_TEXT if dtype == "string" else dtype) for name, dtype in fields]
    return with_record(lines.where(~is_blank()), keep_others=True).select(*typed_fields(as_declared))


def feed_row_count(lines: DataFrame) -> DataFrame:
    """One row: records (non-blank lines, malformed ones included), distinct
    files and blank lines."""
    blank = is_blank()
    return lines.agg(F.count(F.when(~blank, F.lit(1))).alias("records"),
                     F.count_distinct("file_name").alias("files"),
                     F.count(F.when(blank, F.lit(1))).alias("blank_lines"))


def customer_id_field(lines: DataFrame) -> DataFrame:
    """The top-level ``customer_id`` of each JSON-object line, as text."""
    return with_record(lines).select("file_name", "line_no", json_field("customer_id").alias("customer_id"))
