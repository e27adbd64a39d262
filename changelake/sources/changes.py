"""Exported change-stream documents: one JSON document per line or per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators.capture import change_rows
from changelake.schemas import CHANGE_LINES


def read_changes(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "text",
    file_glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Typed change rows from exported documents, as a batch or a stream.

    ``fmt`` is "text" for JSON lines or "parquet" for files with a ``doc``
    column.  The schema is declared, never inferred, and a stream reads each
    new file once (``max_files`` caps files per micro-batch).
    """
    reader = spark.readStream if streaming else spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "text":
        docs = reader.text(path).withColumnRenamed("value", "doc")
    else:
        docs = reader.schema(CHANGE_LINES).parquet(path)
    return change_rows(docs)
