"""Ad-hoc SQL over the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The view name reports are written against.
WAREHOUSE_VIEW = "orders_analytics"

# The first report: events per operation code.
OP_COUNTS_STATEMENT = """
SELECT op, COUNT(*) AS count
FROM orders_analytics
GROUP BY op
ORDER BY op
"""


def warehouse_sql(table: DataFrame, statement: str = OP_COUNTS_STATEMENT, view: str = WAREHOUSE_VIEW) -> DataFrame:
    """Register ``table`` as a temporary view and run ``statement`` over it with Spark SQL."""
    table.createOrReplaceTempView(view)
    return table.sparkSession.sql(statement)
