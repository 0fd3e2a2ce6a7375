"""Column expressions shared by the operators; all run inside Spark's generated code."""

from wearwatch.functions.columns import (
    abs_zscore,
    nan_to_null,
    row_max,
    signed_ratio,
    table_lookup,
)

__all__ = ["abs_zscore", "nan_to_null", "row_max", "signed_ratio", "table_lookup"]
