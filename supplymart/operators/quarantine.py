"""Raw rows that the metrics lose or count twice, with the reason and the money on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.operators.cleaning import convert_to_eaches, delivery_actual_arrival, order_created_at


def _missing(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Rows whose ``key`` is set but not known."""
    return rows.filter(F.col(key).isNotNull()).join(known.select(key), key, "left_anti")


def _entries(name: str, rows: DataFrame, value: Column, reasons: dict[str, DataFrame]) -> DataFrame:
    """One entry per id and reason, with the number of copies and one whole copy.

    The reasons are found on ids alone; whole rows are only read for ids that have one.
    """
    key = rows.columns[0]
    found = reduce(DataFrame.unionByName, [bad.select(F.col(key).alias("row_id"), F.lit(reason).alias("reason"))
                                           for reason, bad in reasons.items()]).distinct()
    whole = rows.select(F.col(key).alias("row_id"), value.cast("decimal(18,2)").alias("value_inr"),
                        F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("raw_row"))
    copy = F.min(F.struct("raw_row", "value_inr"))
    return (whole.join(found, "row_id").groupBy("row_id", "reason").agg(F.count(F.lit(1)).alias("copies"), copy.alias("copy"))
            .select(F.lit(name).alias("table_name"), "row_id", "reason", "copies", "copy.value_inr", "copy.raw_row"))


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.groupBy(rows.columns[0]).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def unusable_rows(outlets: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                  deliveries: DataFrame, returns: DataFrame) -> DataFrame:
    """Every raw row that joins drop, units or times leave out, or repeats count twice.

    One row per table, id and reason; ``raw_row`` is the row as JSON. The first column of
    each table is its id. Missing references (null) are not unknown ones.
    """
    created, arrival = order_created_at(), delivery_actual_arrival()
    return reduce(DataFrame.unionByName, [
        _entries("order_headers", orders, F.col("order_value_gross_inr"), {
            "unknown_outlet": _missing(orders, "outlet_id", outlets),
            "unreadable_time": orders.filter(created.isNull())}),
        _entries("order_lines", lines, F.col("line_value_inr"), {
            "unknown_order": _missing(lines, "order_id", orders),
            "unknown_product": _missing(lines, "product_id", products),
            "no_eaches": convert_to_eaches(lines).filter("ordered_eaches is null"),
            "repeated_row": _repeated(lines)}),
        _entries("deliveries", deliveries, F.lit(None), {
            "unknown_order": _missing(deliveries, "order_id", orders),
            "unreadable_time": deliveries.filter(F.col("actual_arrival").isNotNull() & arrival.isNull()),
            "repeated_row": _repeated(deliveries)}),
        _entries("returns_credit_notes", returns, F.col("credit_note_value_inr"), {
            "unknown_order": _missing(returns, "order_id", orders),
            "unknown_product": _missing(returns, "product_id", products),
            "repeated_row": _repeated(returns)}),
    ])
