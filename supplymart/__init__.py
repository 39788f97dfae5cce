"""Supply-chain analytics on Spark.

Cleans a grocery distributor's raw operational tables into marts, computes
service and cost metrics (fill rate, on-time-in-full, route lateness, cold
chain, returns, freight), flattens stored carrier-billing API responses,
extracts competitor listings from stored web pages, matches them to the
catalogue to measure price gaps, and reports data-quality checks as tables.

Every job is a DataFrame transformation: operators take DataFrames and return
DataFrames; ``supplymart.plans`` wires them to tables stored as Parquet.
"""

__version__ = "0.1.0"
