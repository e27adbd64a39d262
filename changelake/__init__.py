"""changelake: change-data-capture analytics on Spark.

Change documents of an order collection are turned into a five-field event
envelope, published to a keyed topic, parsed, validated and enriched into an
append-only Parquet stage, loaded into a warehouse table that holds each change
once, and reported on.  Every operator is a DataFrame-to-DataFrame function
built from Spark's native expressions, so the same code runs on batch and
streaming input and is planned by Catalyst.
"""

__version__ = "0.1.0"
