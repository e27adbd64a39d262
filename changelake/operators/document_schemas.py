"""The structures that the order documents have had over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.ordering import number_rows, time_bucket

#: Seconds around 1970 that a timestamp has room for.
READABLE_SECONDS = 253_402_300_799


def document_fields(document: Column) -> Column:
    """The top-level fields of a JSON document with their types, as 'name type' in text order.

    Types are text, number, boolean, null, array and object; an object whose only key
    starts with '$', such as a wrapped date, has that key as its type.  NULL for text that
    is no JSON object, or in which an inner object repeats a key.
    """

    def kind(value: Column) -> Column:
        name = F.schema_of_variant(value)
        keys = F.json_object_keys(F.to_json(value))
        return (
            F.when(value.isNull() | (name == "VOID"), F.lit("null"))
            .when(name == "STRING", F.lit("text"))
            .when(name == "BOOLEAN", F.lit("boolean"))
            .when(name.startswith("ARRAY"), F.lit("array"))
            .when(~name.startswith("OBJECT"), F.lit("number"))
            .when((F.size(keys) == 1) & keys[0].startswith("$"), keys[0])
            .otherwise(F.lit("object"))
        )

    entries = F.map_entries(F.from_json(document, "map<string,variant>"))
    return F.array_sort(F.array_distinct(F.transform(entries, lambda e: F.concat(e["key"], F.lit(" "), kind(e["value"])))))


def schema_versions(changes: DataFrame) -> DataFrame:
    """Every distinct structure of the full documents in typed change rows, numbered by first appearance.

    ``documents`` counts the lines with that structure, repeated ones included;
    ``first_seen`` and ``last_seen`` are cluster times, NULL when no line has a readable
    one.  Such structures are numbered last; ties go by ``fields``.
    """
    held = changes.where("document_state = 'object'").select(document_fields(F.col("document_text")).alias("fields"), "cluster_t")
    time = F.when(F.abs("cluster_t") <= READABLE_SECONDS, F.timestamp_seconds("cluster_t"))
    found = held.where("fields is not null").groupBy("fields").agg(
        F.count("*").alias("documents"), F.min(time).alias("first_seen"), F.max(time).alias("last_seen")
    )
    order = [F.col("first_seen"), F.col("fields")]
    numbered = number_rows(found.withColumn("all", F.lit(0)), ["all"], order, time_bucket(F.col("first_seen")), "version")
    return numbered.select(F.col("version").cast("bigint"), "fields", "documents", "first_seen", "last_seen")
