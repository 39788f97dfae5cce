"""Raw tables: declared required columns, read from Parquet (or CSV).

Each raw table has a set of *required* columns with declared types. A read
checks that they exist, casts them to the declared type, and passes every other
column through unchanged, so new source columns never break a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Required columns of each raw table, as Spark DDL.
REQUIRED_COLUMNS: dict[str, str] = {
    "regions": "region_id BIGINT, region_code STRING, region_name STRING",
    "warehouses": "warehouse_id BIGINT, warehouse_code STRING, warehouse_name STRING, region_id BIGINT",
    "outlets": (
        "outlet_id BIGINT, outlet_code STRING, outlet_name STRING, city STRING, region_id BIGINT, "
        "is_deleted INT, gst_number STRING, phone STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "products": (
        "product_id BIGINT, sku_code STRING, product_name STRING, brand STRING, "
        "pack_size_value DOUBLE, pack_size_uom STRING, mrp_inr DECIMAL(18,2), "
        "list_price_inr DECIMAL(18,2), is_chilled INT, abc_class STRING, category STRING"
    ),
    "product_price_history": (
        "price_history_id BIGINT, product_id BIGINT, mrp_inr DECIMAL(18,2), "
        "list_price_inr DECIMAL(18,2), effective_from DATE, effective_to DATE"
    ),
    "order_headers": (
        "order_id BIGINT, outlet_id BIGINT, order_date DATE, order_status STRING, "
        "source_system STRING, created_at STRING, order_value_gross_inr DECIMAL(18,2)"
    ),
    "order_lines": (
        "order_line_id BIGINT, order_id BIGINT, product_id BIGINT, qty_uom STRING, "
        "ordered_qty BIGINT, allocated_qty BIGINT, delivered_qty BIGINT, "
        "case_pack_at_order INT, line_value_inr DECIMAL(18,2)"
    ),
    "deliveries": (
        "delivery_id BIGINT, order_id BIGINT, route_id BIGINT, warehouse_id BIGINT, "
        "telematics_vendor STRING, planned_arrival STRING, actual_arrival STRING, "
        "delay_minutes INT, delivery_status STRING, temperature_excursion_flag INT, "
        "fuel_cost_inr DECIMAL(18,2)"
    ),
    "returns_credit_notes": (
        "credit_note_id BIGINT, order_id BIGINT, product_id BIGINT, credit_note_date DATE, "
        "return_qty BIGINT, return_reason_code STRING, credit_note_value_inr DECIMAL(18,2), "
        "disposition STRING"
    ),
    "api_pages": (
        "response_id BIGINT, endpoint STRING, request_params STRING, fetched_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
    "site_pages": (
        "page_id BIGINT, url STRING, city STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
    ),
    "price_changes": (
        "price_change_id BIGINT, product_id BIGINT, effective_from DATE, mrp DECIMAL(18,2), "
        "currency STRING, change_reason STRING"
    ),
    "delivery_feed": (
        "record_id BIGINT, delivery_id BIGINT, order_id BIGINT, planned_arrival TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, delay_minutes INT, delivery_status STRING"
    ),
}

# Logs that other departments keep beside the operational tables; most jobs don't read them.
LOG_TABLES = ("price_changes", "delivery_feed")
RAW_TABLES = tuple(name for name in REQUIRED_COLUMNS if name not in LOG_TABLES)


def required_schema(name: str) -> StructType:
    return StructType.fromDDL(REQUIRED_COLUMNS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the required columns of ``df`` to their declared types.

    Missing required columns raise; other columns pass through in place.
    """
    schema = required_schema(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    current = dict(df.dtypes)
    casts = {
        col: F.col(col).cast(dtype)
        for col, dtype in declared.items()
        if current[col] != dtype.simpleString()
    }
    return df.withColumns(casts) if casts else df


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` stored under ``base_dir``.

    Parquet is the default; ``fmt="csv"`` reads ``<name>.csv`` with a header and
    the declared types (no schema inference).
    """
    if fmt == "parquet":
        df = spark.read.parquet(table_path(base_dir, name))
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').csv(f"{base_dir.rstrip('/')}/{name}.csv"))
    else:
        raise ValueError(f"unsupported format {fmt}")
    return conform(df, name)


class Tables:
    """Lazy accessor for the raw tables of one source folder.

    ``Tables(spark, path).order_lines`` reads and conforms the table on first
    use and returns the same DataFrame afterwards.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
