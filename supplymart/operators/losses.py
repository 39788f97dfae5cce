"""Where money is lost: returns against dispatched value, and the cost to serve an outlet.

Lines, credit notes and freight are summed per order or product first and then
stacked, so no fact is ever joined row by row to another and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import money, ratio
from supplymart.operators.cleaning import clean_outlets, convert_to_eaches


def returns_share_of_dispatch(returns: DataFrame, products: DataFrame, lines: DataFrame,
                              deliveries: DataFrame) -> DataFrame:
    """Returned over dispatched value per ABC class, with the reason that costs most.

    A line is dispatched once its order has a delivery. Credit values keep their sign;
    ties between reasons go to the alphabetically first.
    """
    classes = products.select("product_id", "abc_class")
    dispatched = (lines.select("order_id", "product_id", "line_value_inr")
                  .join(deliveries.select("order_id"), "order_id", "left_semi")
                  .groupBy("product_id").agg(F.sum("line_value_inr").alias("dispatched"))
                  .join(classes, "product_id"))
    returned = (returns.groupBy("product_id", "return_reason_code").agg(F.sum("credit_note_value_inr").alias("returned"))
                .join(classes, "product_id")
                .groupBy("abc_class", "return_reason_code").agg(F.sum("returned").alias("returned")))
    reason, value = F.col("return_reason_code"), F.col("returned")
    leading = F.min_by(reason, F.when(reason.isNotNull() & value.isNotNull(), F.struct(-value, reason)))
    return _shares(dispatched.unionByName(returned, allowMissingColumns=True).groupBy("abc_class"),
                   leading.alias("leading_reason_code"))


def _shares(grouped, *more) -> DataFrame:
    """Dispatched and returned value and their ratio, then ``more`` aggregates."""
    dispatched, returned = money(F.sum("dispatched")), money(F.sum("returned"))
    return grouped.agg(dispatched.alias("dispatched_value_inr"), returned.alias("returned_value_inr"),
                       ratio(returned, dispatched).alias("returns_share"), *more)


def cold_chain_return_impact(deliveries: DataFrame, lines: DataFrame, products: DataFrame,
                             returns: DataFrame) -> DataFrame:
    """Returned over dispatched value of orders with and without a temperature excursion,
    for chilled and other products.

    Orders without a delivery and unknown products are left out. An order with several
    deliveries counts once; one excursion among them is enough.
    """
    flag = F.coalesce(F.col("temperature_excursion_flag") == 1, F.lit(False))
    orders = deliveries.groupBy("order_id").agg(F.max(flag).alias("had_excursion"))
    values = (lines.select("order_id", "product_id", F.col("line_value_inr").alias("dispatched"))
              .unionByName(returns.select("order_id", "product_id", F.col("credit_note_value_inr").alias("returned"))
                           .filter("order_id is not null"), allowMissingColumns=True))
    per_order = (values.join(products.select("product_id", "is_chilled"), "product_id").groupBy("order_id", "is_chilled")
                 .agg(F.sum("dispatched").alias("dispatched"), F.sum("returned").alias("returned")))
    return _shares(per_order.join(orders, "order_id").groupBy("is_chilled", "had_excursion"))


def cost_to_serve_by_outlet(outlets: DataFrame, orders: DataFrame, lines: DataFrame, deliveries: DataFrame,
                            returns: DataFrame, freight: DataFrame) -> DataFrame:
    """Billed freight and returned goods against dispatched value, per outlet with a delivery.

    ``freight`` gives each warehouse's ``freight_cost_per_delivered_each_inr``. Every each
    delivered from a warehouse carries that cost, once per delivery of its order, as the
    cost was worked out. Test and deleted outlets are left out.
    """
    rates = freight.select("warehouse_id", F.col("freight_cost_per_delivered_each_inr").alias("rate"))
    freight_per_each = (deliveries.groupBy("order_id", "warehouse_id").agg(F.count(F.lit(1)).alias("rows"))
                        .join(rates, "warehouse_id", "left")
                        .groupBy("order_id").agg(F.sum(F.col("rows") * F.col("rate")).alias("per_each")))
    sold = convert_to_eaches(lines).groupBy("order_id").agg(
        F.sum("line_value_inr").alias("dispatched"), F.sum("delivered_eaches").alias("eaches"))
    served = freight_per_each.join(sold, "order_id", "left").select(
        "order_id", "dispatched", (F.col("per_each") * F.col("eaches")).alias("freight"), F.lit(True).alias("served"))
    returned = (returns.filter("order_id is not null").groupBy("order_id")
                .agg(F.sum("credit_note_value_inr").alias("returned")))
    totals = (served.unionByName(returned, allowMissingColumns=True)
              .join(orders.select("order_id", "outlet_id"), "order_id").groupBy("outlet_id")
              .agg(money(F.sum("dispatched")).alias("dispatched_value_inr"), F.sum("freight").alias("freight_inr"),
                   money(F.sum("returned")).alias("returned_value_inr"), F.max("served").alias("served"))
              .filter("served"))
    cost = F.coalesce("freight_inr", F.lit(0.0)) + F.coalesce(F.col("returned_value_inr").cast("double"), F.lit(0.0))
    return (clean_outlets(outlets).filter("not is_test").join(totals, "outlet_id")
            .select("outlet_id", "outlet_code", "region_id", "dispatched_value_inr", "freight_inr", "returned_value_inr",
                    ratio(cost, F.col("dispatched_value_inr")).alias("cost_share")))
