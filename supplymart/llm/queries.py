"""Corpus jobs of ``(spark, base_dir)``: read a folder's tables, run one operator, return the result.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm import (decontamination, html_extract, importance_sampling, line_dedup, ngram_join,
                            paragraph_dedup, prefix_trie, quality_filter, sampled_pieces, token_counts, toxicity,
                            vector_search)
from supplymart.session import ship_package


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json")).drop("text")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    return line_dedup.remove_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on labelled ones outside the held-out quarter."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, base_dir, "labels"))
    return (toxicity.score_documents(docs, model).withColumn("held_out", toxicity.held_out(docs["doc_id"]))
            .select("doc_id", "held_out", "score", "predicted"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return ngram_join.link_components(_table(spark, base_dir, "documents"))


def sampled_document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the same text."""
    model = vocabulary("piece_bpe_32k.model")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    pieces = sampled_pieces.encode_documents(docs, model)
    restored = sampled_pieces.decode_pieces(pieces["pieces"], model).eqNullSafe(pieces["text"])
    return pieces.select("doc_id", "n_pieces", "pieces", restored.alias("restored"))


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of every document that an earlier one holds, exactly or nearly."""
    return paragraph_dedup.repeated_passages(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base rules and n-gram verdict for every document; those labelled good set the target."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    trusted = _table(spark, base_dir, "labels").filter("quality = 1")
    return quality_filter.judge_quality(docs, quality_filter.ngram_ratios(docs, trusted)).drop("text")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract_pages(pages).drop("html")


def documents_with_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that every document holds, and whether there are any."""
    found = decontamination.leaked_items(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                         _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefixes that conversations share, after those of one group have got common first turns."""
    turns = _table(spark, base_dir, "conversations").select("conv_id", "turn", "role", "text")
    return prefix_trie.prefix_nodes(prefix_trie.shared_heads(turns))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, base_dir, "embeddings")
    return vector_search.top_matches(vectors.filter("vec_id % 50 = 0"), vectors)


def documents_drawn_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn in favour of n-grams that the benchmark's texts hold."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    gains = importance_sampling.bucket_gains(importance_sampling.bucket_counts(docs),
                                             importance_sampling.bucket_counts(_table(spark, base_dir, "benchmark")))
    weighed = importance_sampling.add_weights(docs, gains).drop("text")
    return importance_sampling.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
