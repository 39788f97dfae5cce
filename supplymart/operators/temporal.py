"""The price window in force when an order line was placed (interval join).

Price history is a type-2 slowly changing dimension: each row is valid from
``effective_from`` to ``effective_to``, both inclusive, with a null end for the
open window. The join is an equi-join on ``product_id`` with the date range as
a residual condition, so Spark plans it as a hash join (broadcast when the
history is small by its statistics, otherwise a shuffle join whose skewed
partitions adaptive execution splits) rather than a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRICED_COLUMNS = ["order_line_id", "order_id", "product_id", "order_date", "price_history_id",
                  "mrp_as_of_order", "list_price_as_of_order", "effective_from", "effective_to"]


def price_as_of_order(lines: DataFrame, orders: DataFrame, history: DataFrame,
                      keep_line_columns: bool = False) -> DataFrame:
    """Attach to each line every price window containing its order date.

    Lines of unknown orders drop out; a line in a gap gets one row of nulls and
    a line inside overlapping windows gets one row per window. Repeated lines
    stay repeated.
    """
    dated = lines.join(orders.select("order_id", "order_date"), "order_id", "inner")
    windows = history.select(
        F.col("product_id").alias("_ph_product_id"), "price_history_id",
        F.col("mrp_inr").alias("mrp_as_of_order"),
        F.col("list_price_inr").alias("list_price_as_of_order"),
        "effective_from", "effective_to",
    )
    cond = ((dated["product_id"] == windows["_ph_product_id"])
            & (windows["effective_from"] <= dated["order_date"])
            & (windows["effective_to"].isNull() | (dated["order_date"] <= windows["effective_to"])))
    priced = dated.join(windows, cond, "left").drop("_ph_product_id")
    if keep_line_columns:
        rest = [c for c in priced.columns if c not in PRICED_COLUMNS]
        return priced.select(*PRICED_COLUMNS, *rest)
    return priced.select(*PRICED_COLUMNS)
