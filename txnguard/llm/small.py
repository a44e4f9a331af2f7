"""Joining large tables with tables that are expected to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import scratch_path


def small_side(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``table``, computed once and marked for broadcast if it has at most ``most_rows`` rows.

    A larger one is left to Spark, which then shuffles both sides of the join
    and splits hot keys.
    """
    path = scratch_path(table.sparkSession, "small")
    table.write.parquet(path)
    written = table.sparkSession.read.parquet(path)
    return F.broadcast(written) if written.count() <= most_rows else written
