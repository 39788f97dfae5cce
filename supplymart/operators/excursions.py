"""What the temperature-excursion flag follows: each attribute's departure from chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.timeparse import parse_ymd_hms
from supplymart.operators.metrics import chilled_orders

ATTRIBUTES = ["telematics_vendor", "route_id", "warehouse_id", "temp_monitoring", "planned_month", "has_chilled_item"]


def diagnose_excursion_flag(deliveries: DataFrame, warehouses: DataFrame, lines: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Excursions of every attribute value against those expected if the flag ignored it.

    ``deviation`` is the difference in standard deviations of a draw without regard to
    the attribute. A flag that tells of real excursions follows chilled orders and
    warehouses; one that follows a vendor or a month points to a faulty source.
    Deliveries without a flag are left out and repeated ones count once. A missing
    value is null and has its own row.
    """
    flagged = (deliveries.filter("temperature_excursion_flag is not null").dropDuplicates(["delivery_id"])
               .join(warehouses.select("warehouse_id", "temp_monitoring"), "warehouse_id", "left")
               .join(chilled_orders(lines, products), "order_id", "left")
               .withColumn("planned_month", F.date_format(parse_ymd_hms(F.col("planned_arrival")), "yyyy-MM")))
    values = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                                for a in ATTRIBUTES]))
    counts = (flagged.select("temperature_excursion_flag", values).groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("deliveries"),
                   F.count_if(F.col("temperature_excursion_flag") == 1).alias("excursions")))
    # An attribute's rows add up to all deliveries; it has one for each vendor, route or month.
    attribute = Window.partitionBy("attribute")
    n, found = F.sum("deliveries").over(attribute), F.sum("excursions").over(attribute)
    expected = F.col("expected_excursions")
    spread = F.sqrt(expected * (1 - F.col("_found") / F.col("_n")) * (1 - F.col("deliveries") / F.col("_n")))
    return (counts.withColumns({"_n": n, "_found": found})
            .withColumn("expected_excursions", F.col("deliveries") * F.col("_found") / F.col("_n"))
            .withColumn("deviation", F.when(spread != 0, F.round((F.col("excursions") - expected) / spread, 6)))
            .drop("_n", "_found"))
