"""Landed text files: telemetry and remaining-life labels, one row per physical line.

Files arrive as rows ``(file, line_no, line)``. Telemetry files (``train_FD00k.txt``,
``test_FD00k.txt``) hold whitespace-separated fields: unit, cycle, three settings and 21
sensors. Label files (``RUL_FD00k.txt``) hold one integer per non-blank line, the i-th labelling
unit i of the test file of the same folder and fleet.

Parsing is tokenising with a regular expression and validating every token with another, all
inside Spark expressions; lines that are not valid records go to a quarantine table with their
text instead of being coerced (Spark's CSV reader would read ``"12 "`` as a null integer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.ranges import ranged_row_number
from wearwatch.schema import TEXT_FIELDS

# Token: a maximal run of characters other than ASCII space, tab, CR, LF, VT and FF.
TOKEN = r"[^ \t\r\n\x0B\f]+"
UNSIGNED_INT = r"^[0-9]+\z"
# Decimal number: optional sign, digits with optional fraction or a fraction alone, optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
N_FIELDS = len(TEXT_FIELDS)


def _base_name() -> Column:
    return F.regexp_extract(F.col("file"), r"([^/]*)$", 1)


def _fleet() -> Column:
    return F.regexp_extract(F.col("file"), r"([0-9])\.txt$", 1).try_cast("int")


def _folder() -> Column:
    return F.regexp_extract(F.col("file"), r"^(.*/)?[^/]*$", 1)


def _lines(raw: DataFrame) -> DataFrame:
    """Distinct physical lines (copies of the same file and line number count once)."""
    return raw.select("file", F.col("line_no").cast("long"), "line").dropDuplicates(["file", "line_no"])


def tokenised_telemetry(raw: DataFrame) -> DataFrame:
    base = _base_name()
    # ``contains`` reaches the parquet scan as a pushed filter; the exact test follows
    pre = F.col("file").contains("train_") | F.col("file").contains("test_")
    rows = _lines(raw.where(pre)).where(base.startswith("train_") | base.startswith("test_"))
    return rows.withColumn("_tok", F.regexp_extract_all(F.col("line"), F.lit(TOKEN), 0)).where(
        F.size("_tok") > 0)


def _valid_telemetry(tok: Column) -> Column:
    n = F.size(tok)
    head_ok = F.forall(F.slice(tok, 1, 2), lambda t: t.rlike(UNSIGNED_INT))
    rest_ok = F.forall(F.slice(tok, 3, N_FIELDS), lambda t: t.rlike(DECIMAL) | (F.lower(t) == "nan"))
    ints_fit = tok[0].try_cast("long").isNotNull() & tok[1].try_cast("long").isNotNull()
    return (n >= 2) & (n <= N_FIELDS) & head_ok & rest_ok & ints_fit


def _field(tok: Column, i: int, kind: str) -> Column:
    t = F.get(tok, i)
    if kind == "long":
        return t.try_cast("long")
    return F.when(F.lower(t) == "nan", F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def parse_telemetry(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) from landed telemetry lines. Readings: file, line_no, fd_id, split,
    unit, cycle, setting_1..3, sensor_1..21 (missing trailing fields NULL, 'nan' NULL)."""
    t = tokenised_telemetry(raw).withColumn("_ok", _valid_telemetry(F.col("_tok")) & _fleet().isNotNull())
    split = F.when(_base_name().startswith("train_"), "train").otherwise("test")
    good = t.where(F.col("_ok")).select(
        "file", "line_no", _fleet().alias("fd_id"), split.alias("split"),
        *[_field(F.col("_tok"), i, "long" if i < 2 else "double").alias(name)
          for i, name in enumerate(TEXT_FIELDS)])
    bad = t.where(~F.col("_ok")).select("file", "line_no", F.col("line").alias("text"))
    return good, bad


def parse_rul_labels(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine) from landed label files. Non-blank lines of a file are numbered
    1, 2, ... in line order; a numbered line holding one unsigned integer labels that unit."""
    base = _base_name()
    rows = _lines(raw.where(F.col("file").contains("RUL_"))).where(base.startswith("RUL_"))
    rows = rows.withColumn("_tok", F.regexp_extract_all(F.col("line"), F.lit(TOKEN), 0)).where(F.size("_tok") > 0)
    # lines are numbered within ranges of line numbers, so one large file is not one task
    rows = ranged_row_number(rows, "file", ["line_no"], "unit")
    ok = (F.size("_tok") == 1) & F.col("_tok")[0].rlike(UNSIGNED_INT) & F.col("_tok")[0].try_cast("long").isNotNull()
    rows = rows.withColumn("_ok", ok)
    good = rows.where(F.col("_ok")).select("file", _fleet().alias("fd_id"), "unit",
                                           F.col("_tok")[0].cast("long").alias("rul"))
    bad = rows.where(~F.col("_ok")).select("file", "line_no", "unit", F.col("line").alias("text"))
    return good, bad


def label_test_units(labels: DataFrame, readings: DataFrame) -> DataFrame:
    """Attach each label to the test file it describes: same folder and fleet."""
    lab = labels.withColumn("_folder", _folder())
    tests = readings.where(F.col("split") == "test").select(
        _folder().alias("_folder"), "fd_id", F.col("file").alias("test_file")).distinct()
    return lab.join(tests, ["_folder", "fd_id"], "left").drop("_folder")


def landed_folder() -> Column:
    """The path of a landed file up to its last slash."""
    return F.regexp_extract(F.col("file"), r"^(.*)/[^/]*$", 1)


def first_lines(readings: DataFrame) -> DataFrame:
    """One row per file, unit and cycle: where a file repeats them, its first line counts."""
    rest = [c for c in readings.columns if c not in ("file", "unit", "cycle")]
    first = readings.groupBy("file", "unit", "cycle").agg(F.min_by(F.struct(*rest), "line_no").alias("_first"))
    return first.select("file", "unit", "cycle", "_first.*")
