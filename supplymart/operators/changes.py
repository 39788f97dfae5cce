"""What changed: drivers of a fill-rate move between weeks, and price changes against their log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.arith import ratio
from supplymart.operators.cleaning import clean_outlets, convert_to_eaches


def fill_rate_change_drivers(lines: DataFrame, orders: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    """What each category, product and outlet contributed to a region's fill rate from one week to the next.

    A member's shortfall in a week is the eaches it missed as a share of all that the
    region ordered. Its contribution is last week's shortfall less this week's, so
    the contributions of each dimension add up to the change of the fill rate.
    Weeks begin on Monday. A week is reported if the region ordered something in it
    and in the one before.
    """
    kept = orders.filter(F.col("order_status") != "CANCELLED").select(
        "order_id", "outlet_id", F.date_trunc("week", "order_date").cast("date").alias("week_start"))
    regions = clean_outlets(outlets).filter(~F.col("is_test")).select("outlet_id", "region_id")
    eaches = lambda c: F.coalesce(F.sum(c), F.lit(0))
    # The finest grain that all three dimensions share, so lines are read and joined once.
    sold = (convert_to_eaches(lines).join(kept, "order_id").join(regions, "outlet_id")
            .groupBy("region_id", "week_start", "outlet_id", "product_id")
            .agg(eaches("ordered_eaches").alias("ordered"), eaches("delivered_eaches").alias("delivered"))
            .join(products.select("product_id", "category"), "product_id", "left"))

    members = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("member"))
                                 for d, c in (("category", "category"), ("product", "product_id"), ("outlet", "outlet_id"))]))
    missed = (sold.select("region_id", "week_start", (F.col("ordered") - F.col("delivered")).alias("missed"), members)
              .groupBy("region_id", "week_start", "dimension", "member").agg(F.sum("missed").alias("missed")))
    # A week's figures count for itself and, as the week before, for the next one.
    sides = F.inline(F.array(
        F.struct(F.col("week_start").alias("week"), F.col("missed").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("week_start", 7).alias("week"), F.lit(0).cast("long").alias("now"), F.col("missed").alias("before"))))
    moves = (missed.select("region_id", "dimension", "member", sides)
             .groupBy("region_id", "week", "dimension", "member").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    totals = (sold.groupBy("region_id", "week_start").agg(F.sum("ordered").alias("ordered"), F.sum("delivered").alias("delivered"))
              .filter(F.col("ordered") > 0))
    before = totals.select("region_id", F.date_add("week_start", 7).alias("week_start"),
                           F.col("ordered").alias("ordered_before"), F.col("delivered").alias("delivered_before"))
    weeks = totals.join(before, ["region_id", "week_start"])
    return (moves.withColumnRenamed("week", "week_start").join(weeks, ["region_id", "week_start"]).select(
        "region_id", "week_start", "dimension", "member",
        ratio(F.col("delivered_before"), F.col("ordered_before")).alias("previous_fill_rate"),
        ratio(F.col("delivered"), F.col("ordered")).alias("fill_rate"),
        (F.col("before") / F.col("ordered_before") - F.col("now") / F.col("ordered")).alias("contribution")))


def price_change_audit(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue's price windows against the log of decided changes, by product and start date.

    ``NOT_LOGGED`` without a log entry, ``NOT_APPLIED`` without a price window,
    ``AGREES`` if a log entry in INR has the price of a window, else ``DIFFERS``.
    Entries in other currencies, or without one, never agree.
    """
    in_inr = F.coalesce(F.col("currency") == "INR", F.lit(False))
    windows = history.select("product_id", "effective_from", F.col("mrp_inr").alias("price"), F.lit(1).alias("window"),
                             F.lit(0).alias("entry"), F.lit(False).alias("in_inr"), F.lit(False).alias("reason"))
    entries = changes.select("product_id", "effective_from", F.col("mrp").alias("price"), F.lit(0).alias("window"),
                             F.lit(1).alias("entry"), in_inr.alias("in_inr"), F.col("change_reason").isNotNull().alias("reason"))
    # Equal prices of a product and date meet first, so agreement needs no list of prices.
    prices = (windows.unionByName(entries).groupBy("product_id", "effective_from", "price")
              .agg(F.sum("window").alias("windows"), F.sum("entry").alias("entries"), F.max("in_inr").alias("in_inr"),
                   F.max("reason").alias("reason")))
    agrees = F.col("price").isNotNull() & (F.col("windows") > 0) & F.col("in_inr")
    audit = prices.groupBy("product_id", "effective_from").agg(
        F.sum("windows").alias("price_windows"), F.sum("entries").alias("log_entries"),
        F.max(agrees).alias("agrees"), F.max("reason").alias("has_reason"))
    status = (F.when(F.col("log_entries") == 0, "NOT_LOGGED").when(F.col("price_windows") == 0, "NOT_APPLIED")
              .when(F.col("agrees"), "AGREES").otherwise("DIFFERS"))
    return audit.select("product_id", "effective_from", "price_windows", "log_entries", status.alias("audit_status"),
                        "has_reason")
