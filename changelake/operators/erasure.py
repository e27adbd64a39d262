"""Erasing what the topic and the warehouse hold about given users.

The stores are never changed in place: a job writes what stays to a new place, and the
old one can be removed once nobody reads it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions import utf8_text
from changelake.operators.ingest import valid_events

NOBODY = ["", "None"]


def named_users(parsed: DataFrame) -> DataFrame:
    """``order_id`` and ``user_id`` of every valid record that names a user, with the record's place."""
    user = F.try_element_at("payload", F.lit("user_id"))
    return valid_events(parsed).select("topic", "partition", "offset", "order_id", user.alias("user_id")).where(~F.col("user_id").isin(NOBODY))


def most_named_user(named: DataFrame) -> str | None:
    """The user that the most records name; of several, the one whose id sorts first."""
    first = named.distinct().groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return first.user_id if first else None


def orders_of(named: DataFrame, user_ids: Iterable[str]) -> DataFrame:
    """``order_id`` of every order that a record ties to one of the users."""
    return named.where(F.col("user_id").isin(list(user_ids)) & ~F.col("order_id").isin(NOBODY)).select("order_id").distinct()


def without_orders(rows: DataFrame, orders: DataFrame, column: str = "order_id") -> DataFrame:
    """Rows whose ``column`` names none of the orders; rows without an order stay."""
    return rows.join(orders.select(F.col("order_id").alias(column)), column, "left_anti").select(rows.columns)


def records_without(parsed: DataFrame, orders: DataFrame, user_ids: Iterable[str]) -> DataFrame:
    """Parsed topic records that neither belong to one of the orders nor mention one of the users.

    A record belongs to an order by its key or by its value.  A mention counts anywhere in
    the value's bytes, whether or not they can be parsed.
    """
    mentions = [F.contains(F.col("value"), F.lit(u.encode())) for u in user_ids if u not in NOBODY]
    mentioned = F.coalesce(reduce(Column.__or__, mentions, F.lit(False)), F.lit(False))
    kept = without_orders(parsed.where(~mentioned).withColumn("__key", utf8_text(F.col("key"))), orders, "__key")
    return without_orders(kept, orders).drop("__key")
