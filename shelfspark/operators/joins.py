"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may have and still be shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bytes they may have, written as JSON.
DEFAULT_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are measured once, on the small side only.  Beyond a bound the plain
    DataFrame comes back and Spark plans a shuffle join (with AQE free to
    re-plan it at run time), so a lookup table that grows never blows up
    executor memory.
    """
    width = F.octet_length(F.to_json(F.struct("*"))).cast("long")
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
