"""Prepares a corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents
of the same columns; the last adds token ids. ``run`` writes each result as
Parquet, so a stage that fails can start again from the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.functions.lineage import materialize
from supplymart.llm import decontamination, line_dedup, ngram_join, sampled_pieces, toxicity
from supplymart.session import ship_package


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    ship_package(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_documents(docs, model).filter("predicted = 0").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one holds; those left empty by that go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return (cleaned.filter((F.col("n_removed_lines") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by a key of their own, so of rows that repeat an id or have none
    one stays as well. Texts without words are copies if they share the id.
    """
    ship_package(spark)
    # Written out, so that every later read sees the same keys.
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "document-rows")
    groups = ngram_join.link_components(rows, size=5, percent=80, doc_id="_row").withColumnRenamed("doc_id", "_row")
    has_words = F.col("n_shingles") > 0
    first = (groups.join(rows.select("_row", "doc_id"), "_row")
             .groupBy(F.when(has_words, F.col("component_id")), F.when(~has_words, F.col("doc_id")))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row")).select("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    ship_package(spark)
    found = decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter(F.size("leaked_items") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled token ids beside every document."""
    ship_package(spark)
    return sampled_pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
