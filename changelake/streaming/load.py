"""The load job: committed stage files to the warehouse table.

The stage is read as a file stream, which honours the stage's commit log: a
file is read once, after its batch committed, and stray files of failed
attempts are never read.  Each micro-batch is upserted by
``write_batch`` under the micro-batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.types import StructType

from changelake.schemas import STAGE
from changelake.sources.warehouse_table import ensure_table, write_batch
from changelake.streaming import AVAILABLE_NOW, with_trigger

# How often the loader looks for new stage files.
DEFAULT_POLL = "2 seconds"


def read_stage(
    spark: SparkSession,
    stage_path: str,
    streaming: bool = True,
    max_files: int | None = None,
    schema: StructType = STAGE,
) -> DataFrame:
    """Committed stage rows, as a stream (each file once) or as a batch.

    Both read the stage folder through its commit log, so stray files of
    failed attempts are never read.  Adds ``stage_file``, the file a row came
    from, unless the schema already carries it.
    """
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    rows = reader.parquet(stage_path)
    if "stage_file" not in schema.fieldNames():
        rows = rows.withColumn("stage_file", F.input_file_name())
    return rows


def read_stage_stream(
    spark: SparkSession,
    stage_path: str,
    max_files: int | None = None,
    schema: StructType = STAGE,
) -> DataFrame:
    """Committed stage rows as a stream, each file once (see ``read_stage``)."""
    return read_stage(spark, stage_path, True, max_files, schema)


def start_stage_scan(
    spark: SparkSession,
    stage_path: str,
    out_path: str,
    checkpoint: str,
    trigger: str = DEFAULT_POLL,
    max_files: int | None = None,
    schema: StructType = STAGE,
) -> StreamingQuery:
    """Copy every committed stage row, each file once, to a Parquet table (append, checkpointed)."""
    writer = (
        read_stage_stream(spark, stage_path, max_files, schema)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
    )
    return with_trigger(writer, trigger).start()


def start_loader(
    spark: SparkSession,
    stage_path: str,
    warehouse_path: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the checkpointed loader from the stage into the warehouse."""
    ensure_table(spark, warehouse_path)

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), warehouse_path, batch_id)

    writer = read_stage_stream(spark, stage_path, max_files).writeStream.foreachBatch(load).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, trigger).start()


def run_loader(
    spark: SparkSession,
    stage_path: str,
    warehouse_path: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    max_files: int | None = None,
) -> None:
    """Run the loader until it stops."""
    start_loader(spark, stage_path, warehouse_path, checkpoint, trigger, max_files).awaitTermination()
