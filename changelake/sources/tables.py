"""Batch access to tables kept as Parquet under one root folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path that a file stream takes for table ``name``, be it one Parquet file or a folder of them.

    A stream refuses the plain path of a single file; a pattern that only the table matches suits both.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Parquet carries the schema, columns are pruned at the scan."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer tasks than the session has cores.

    A table stored as one or two large row groups is scanned by that many
    tasks; before CPU-heavy parsing it is dealt round-robin over the cores.
    Inputs that already arrive in enough tasks are returned unchanged, so large
    tables never pay for the extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        tasks = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df if tasks >= cores else df.repartition(cores)
