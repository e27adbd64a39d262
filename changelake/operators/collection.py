"""The order collection itself, rebuilt from its change log, and its start as a snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of snapshot documents begin so; a database gives its own changes hexadecimal tokens.
SNAPSHOT_TOKEN = "snapshot-"
FIELDS = ["order_id", "user_id", "status", "currency"]


def restored_documents(changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """Every document that the collection held at ``moment``, from typed change rows with their ``doc`` line.

    A document's last change before the moment decides: by cluster time and counter, then
    token, then the line itself.  It is gone after a delete.  Changes that carry no document
    and are no delete, and those without a document id or a readable cluster time, say
    nothing.  Repeated lines and their order do not matter.

    One row per document: its id, the last change's ``cluster_t`` and ``cluster_i``, four
    fields as written (NULL if absent or null) and the whole ``document`` as JSON text.
    The last change is found by partial maxima, so a busy document never lands whole on one task.
    """
    deleted = F.coalesce(F.col("operation_type") == "delete", F.lit(False))
    telling = changes.where(
        F.col("document_id").isNotNull()
        & F.col("cluster_i").isNotNull()
        & (F.col("cluster_t") < int(moment.timestamp()))
        & (deleted | (F.col("document_state") == "object"))
    )
    fields = [F.try_element_at("full_document", F.lit(name)).alias(name) for name in FIELDS]
    content = F.struct("cluster_t", "cluster_i", *fields, F.col("document_text").alias("document"), deleted.alias("deleted"))
    last = telling.groupBy("document_id").agg(F.max_by(content, F.struct("cluster_t", "cluster_i", "token", "doc")).alias("c"))
    return last.where("not c.deleted").select("document_id", "c.*").drop("deleted")


def snapshot_changes(documents: DataFrame) -> DataFrame:
    """Restored documents as change lines that insert them, at the position of their last change.

    The token follows from the document's id, so a repeated snapshot brings the same change ids.
    """
    values = F.struct(
        F.struct(F.concat(F.lit(SNAPSHOT_TOKEN), "document_id").alias("_data")).alias("_id"),
        F.lit("insert").alias("operationType"),
        F.struct(F.col("document_id").alias("_id")).alias("documentKey"),
        F.struct(F.struct(F.col("cluster_t").alias("t"), F.col("cluster_i").alias("i")).alias("$timestamp")).alias("clusterTime"),
    )
    # The document's own text goes in as it is: read and written again, its numbers might change.
    opened = F.regexp_replace(F.to_json(values), r"\}$", "")
    return documents.select(F.concat(opened, F.lit(',"fullDocument":'), "document", F.lit("}")).alias("doc"))


def is_snapshot(change_id: Column) -> Column:
    """Whether a change id comes from a snapshot."""
    return change_id.startswith(f"{{'_data': '{SNAPSHOT_TOKEN}")
