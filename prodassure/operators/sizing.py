"""Size-checked broadcasting.

A side is broadcast only after counting it: tables whose size grows with the
data (one row per unit, per unit and block, ...) are joined with a shuffle
join once they pass the bound, and adaptive execution may still pick a
broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on the estimated bytes of a side that is broadcast explicitly.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _field_bytes(t: T.DataType) -> int:
    if isinstance(t, (T.StringType, T.BinaryType)):
        return 32
    if isinstance(t, (T.ArrayType, T.MapType)):
        return 128
    if isinstance(t, T.StructType):
        return sum(_field_bytes(f.dataType) for f in t.fields)
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough uncompressed width of a row: fixed widths, 32 bytes per string."""
    return max(16, 8 + sum(_field_bytes(f.dataType) for f in df.schema.fields))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether the counted rows of ``df`` times its estimated width stay under ``max_bytes``.

    Counting runs a job, so call this on inputs that are cheap to count:
    written tables and small aggregates.
    """
    return df.count() <= max_bytes // estimated_row_bytes(df)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint when the counted size is under ``max_bytes``; else the plain side."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
