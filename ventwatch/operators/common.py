"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is ever broadcast.  Metric catalogs, topic
# filter sets and register maps are configuration-sized; above this the join
# is left to a shuffle so that nothing unbounded is sent to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    Call it on small, materialised tables (read from storage or staged);
    the row count is taken with a limit so that it stops early.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
