"""Column names, declared types and target-level inference.

Every stage works on long tables.  Input column names are matched ignoring case
and always emitted in lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE = "sample"
PROBE = "probe"
PROBESET = "probeset"
TRANSCRIPT_CLUSTER = "transcript_cluster"
INTENSITY = "intensity_value"
NORMALIZED = "normalized_intensity_value"
VALUE = "value"

# Target levels in order of preference when a table carries both.
TARGET_LEVELS = (TRANSCRIPT_CLUSTER, PROBESET)

CORRECTED_SCHEMA = T.StructType([
    T.StructField(SAMPLE, T.StringType()),
    T.StructField(PROBE, T.LongType()),
    T.StructField(PROBESET, T.StringType()),
    T.StructField(TRANSCRIPT_CLUSTER, T.StringType()),
    T.StructField(INTENSITY, T.DoubleType()),
])

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """Raised when an input table lacks a required column or has a wrong type."""


def resolve(df: DataFrame, name: str) -> str | None:
    """Return the actual column name matching ``name`` ignoring case, or None."""
    wanted = name.lower()
    for col in df.columns:
        if col.lower() == wanted:
            return col
    return None


def infer_target_level(df: DataFrame) -> str:
    """Pick the target level from column names: transcript cluster first, then probe set."""
    for level in TARGET_LEVELS:
        if resolve(df, level) is not None:
            return level
    raise SchemaError(
        "no target column: expected 'transcript_cluster' or 'probeset' (any case), "
        f"found {df.columns}"
    )


def _check_type(field: T.StructField, expected: T.DataType) -> None:
    actual = field.dataType
    ok = (
        isinstance(expected, T.StringType) and isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
        or isinstance(expected, T.LongType) and isinstance(actual, _INTEGRAL)
        or isinstance(expected, T.DoubleType) and isinstance(actual, _NUMERIC)
    )
    if not ok:
        raise SchemaError(
            f"column '{field.name}' has type {actual.simpleString()}, "
            f"which cannot be read as {expected.simpleString()}"
        )


def conform(df: DataFrame, schema: T.StructType, required: list[str],
            any_of: list[str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` ignoring case, cast to the declared types.

    Columns in ``required`` must exist; at least one of ``any_of`` must exist.
    Optional columns that are absent come back as typed nulls.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    for name in required:
        if name.lower() not in by_lower:
            raise SchemaError(f"required column '{name}' is missing; found {df.columns}")
    if any_of and not any(n.lower() in by_lower for n in any_of):
        raise SchemaError(f"none of the columns {any_of} is present; found {df.columns}")
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            _check_type(src, field.dataType)
            cols.append(F.col(f"`{src.name}`").cast(field.dataType).alias(field.name))
    return df.select(cols)
