"""Event positions: an orderable form of the event-time text.

The envelope carries its event time as text such as ``Timestamp(1705322096, 1)``
(cluster time seconds and an in-second counter).  Compared as text, counter 10
sorts before 9, so every ordering in the engine uses the parsed position
``struct(event_time, seq)`` instead.  Text that is a plain date-time becomes that
time with ``seq`` 0; anything else gives a NULL position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact cluster-time form: 1 to 10 digits each, one space after the comma.
CLUSTER_TIME_PATTERN = r"^Timestamp\((\d{1,10}), (\d{1,10})\)\z"

# A date-time text: date, time with optional fraction, optional 'T', optional zone.
DATE_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"(Z|[+-]\d{2}(:?\d{2})?|\s?UTC)?\z"
)
ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?|\s?UTC)\z"


def _cut_numbers(text: Column) -> tuple[Column, Column]:
    """The two numbers where the usual cluster-time text has them."""
    seconds = F.substring_index(F.substring(text, 11, 10), ",", 1).try_cast("bigint")
    counter = F.substring_index(F.substring_index(text, " ", -1), ")", 1).try_cast("bigint")
    return seconds, counter


def _cluster_numbers(text: Column, seconds: Column, counter: Column) -> tuple[Column, Column]:
    """Seconds and counter of the cluster-time form, NULL for any other text.

    Nearly all texts are the two cut numbers as Spark prints them, so the text is
    put together again to compare; only what differs (leading zeros, other forms)
    goes through the pattern.
    """
    usual = (
        (text == F.concat(F.lit("Timestamp("), seconds.cast("string"), F.lit(", "), counter.cast("string"), F.lit(")")))
        & seconds.between(0, 9_999_999_999)
        & counter.between(0, 9_999_999_999)
    )
    return tuple(
        F.when(usual, number).otherwise(F.regexp_extract(text, CLUSTER_TIME_PATTERN, k).try_cast("bigint"))
        for k, number in enumerate([seconds, counter], start=1)
    )


def _date_time(text: Column) -> Column:
    # A text without a zone is UTC; appending 'Z' makes the cast independent of
    # the session time zone.
    zoned = F.when(text.rlike(ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATE_TIME_PATTERN), zoned.try_cast("timestamp"))


def event_position(evt_ts: Column) -> Column:
    """Parse event-time text into ``struct(event_time TIMESTAMP, seq BIGINT)``.

    The struct itself is NULL when the text has neither form, so NULL
    positions can be filtered out or sorted last as a whole.
    """
    seconds, counter = _cluster_numbers(evt_ts, *_cut_numbers(evt_ts))
    event_time = F.coalesce(F.timestamp_seconds(seconds), _date_time(evt_ts))
    seq = F.coalesce(counter, F.lit(0).cast("bigint"))
    return F.when(
        event_time.isNotNull(),
        F.struct(event_time.alias("event_time"), seq.alias("seq")),
    )


def add_position(df, evt_ts: str = "evt_ts", time_col: str = "event_time", seq_col: str = "seq"):
    """Add the position as two columns, each parsed once.

    The numbers are cut out under a generator, which Spark does not merge with later
    steps, so a filter and a projection on the time share one parse.
    """
    text = F.col(evt_ts)
    cut_seconds, cut_counter = _cut_numbers(text)
    cut = df.select("*", F.inline(F.array(F.struct(cut_seconds.alias("__seconds"), cut_counter.alias("__counter")))))
    seconds, counter = _cluster_numbers(text, F.col("__seconds"), F.col("__counter"))
    with_time = cut.withColumn(time_col, F.coalesce(F.timestamp_seconds(seconds), _date_time(text)))
    with_seq = with_time.withColumn(seq_col, F.when(F.col(time_col).isNotNull(), F.coalesce(counter, F.lit(0).cast("bigint"))))
    return with_seq.drop("__seconds", "__counter")


def position_order(position: Column, descending: bool = False) -> list[Column]:
    """Sort expressions for a position column, NULL positions last."""
    if descending:
        return [position.getField("event_time").desc_nulls_last(), position.getField("seq").desc_nulls_last()]
    return [position.getField("event_time").asc_nulls_last(), position.getField("seq").asc_nulls_last()]
