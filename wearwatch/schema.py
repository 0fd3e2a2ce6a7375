"""Column names and types of the telemetry data model."""

from __future__ import annotations

from pyspark.sql import types as T

SENSORS: list[str] = [f"sensor_{i}" for i in range(1, 22)]
SETTINGS: list[str] = [f"setting_{i}" for i in range(1, 4)]
MEASURES: list[str] = SETTINGS + SENSORS

KEY = "unit"
ORDER = "cycle"

# The clean reading table: one current row per (unit, cycle).
CLEAN_COLUMNS: list[str] = ["unit", "cycle", "fd_id", "split", *MEASURES, "ingested_at"]

# Landed text files carry these 26 fields per line, in this order.
TEXT_FIELDS: list[str] = ["unit", "cycle", *MEASURES]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("unit", T.LongType()),
        T.StructField("cycle", T.LongType()),
        T.StructField("fd_id", T.IntegerType()),
        T.StructField("split", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in MEASURES],
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def sensor_number(name: str) -> int:
    """Number of a sensor column, so that lists sort as sensor_1, sensor_2, ..., sensor_21."""
    return int(name.rsplit("_", 1)[1])


def delta_name(sensor: str) -> str:
    return f"d_{sensor}"
