"""Structured Streaming jobs: capture, ingest, load and live views.

Each job is a checkpointed streaming query, so a restart resumes from the
saved source position and its sink never repeats or loses a committed batch.
``trigger`` is either a processing-time interval such as ``"2 seconds"`` or
``"available-now"`` (process everything present, then stop).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from changelake.workspace import is_complete

AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    """Apply a trigger given as text."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_once(df: DataFrame, folder: str, keys: list[str] | None = None) -> bool:
    """Write a micro-batch's rows to its own folder unless an earlier attempt finished.

    Spark marks a finished write.  A replayed batch that finds the marker writes
    nothing; one that finds part of its rows without the marker adds only the rows
    that are missing, so nothing is lost, repeated or deleted.  Rows are told by all their
    columns, or by ``keys`` if other columns (a clock, say) differ between attempts.
    """
    spark = df.sparkSession
    if is_complete(spark, folder):
        return False
    try:
        present = spark.read.schema(df.schema).parquet(folder)
        if keys:
            found = present.select(*(F.col(k).alias(f"_{k}") for k in keys))
            df = df.join(found, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        else:
            df = df.exceptAll(present)
    except AnalysisException:
        pass
    df.write.mode("append").parquet(folder)
    return True
