"""Quality rules for whole texts, in DataFrame functions only.

Base rules count words, symbols, repeated lines and repeated five-word windows.
The verdict on the rest compares two multinomials over hashed n-grams: one of
trusted documents, one of the whole corpus. A text's score is made of mean
log-likelihood ratios per n-gram, so long and short texts meet one threshold and
every text gets the same answer each time.

The n-grams are single words and pairs of them, each counted in three forms:
whole, and by its first and its last three characters. Whole words tell what a
text speaks of. Their edges hold the punctuation, symbols and inflection that tell
prose from tables, debris and shouting, in rare and unknown words too.

Words are laid out as rows, whose hashes and sums run in generated code, and are
summed per text before anything is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.lineage import materialize

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]+"
BUCKETS = 1 << 15
EDGE = 3
# Forms in which a word counts; each has BUCKETS of its own.
FORMS = (lambda word: word, lambda word: F.left(word, F.lit(EDGE)), lambda word: F.right(word, F.lit(EDGE)))
WINDOW = 5
# Log-ratios are whole numbers of this part, so that sums don't depend on their order.
UNIT = 1e-6
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>"))


def _digest(text: str) -> list[Column]:
    """Two hashes by which equal texts are known; a null text equals an empty one."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return [F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(WINDOW), whole).alias("b")]


def _by_word(texts: DataFrame) -> DataFrame:
    """A row per word of ``words`` with the ``next`` one; one without a word for texts that have none."""
    return texts.withColumn("pairs", F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, F.size("words")).alias("next"))).select(
        *[c for c in texts.columns if c != "words"], F.inline_outer("pairs").alias("word", "next"))


def _buckets() -> list[Column]:
    """Buckets of a word and of it with the next one, in each form; the last word stands alone twice."""
    return [F.xxhash64(*ngram).bitwiseAND(F.lit(BUCKETS - 1)).cast("int") + i * BUCKETS
            for i, form in enumerate(FORMS)
            for ngram in ([form(F.col("word"))], [form(F.col("word")), form(F.col("next"))])]


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text has no words. Input columns with these names are replaced.
    """
    return _with_stats(docs, text, _counted(docs, text).select("a", "b", *COUNTS).distinct(), COUNTS)


def _with_stats(docs: DataFrame, text: str, stats: DataFrame, names: list[str]) -> DataFrame:
    """Every row of ``docs`` with the statistics of its text."""
    kept, key = [c for c in docs.columns if c not in names], "text_digest"
    while key in kept:
        key = f"_{key}"
    # Rows travel with the digest, so the text itself only does where it is asked for.
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], F.struct(*_digest(text)).alias(key))
    return keyed.join(stats.select(F.struct("a", "b").alias(key), *names), key).select(*[f"`{c}`" for c in kept], *names)


def _counted(docs: DataFrame, text: str) -> DataFrame:
    """Digest (``a``, ``b``), ``words`` and base counts of each row's text."""
    df = docs.select(*_digest(text), F.coalesce(F.col(text), F.lit("")).alias("whole"))
    # Each step is a column of its own because an expression used twice would be computed twice.
    df = df.withColumn("words", _words(F.col("whole")))
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    word = lambda i: F.col("hashes")[i]  # always inside the array here, which saves a check per word
    windows = F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW),
                          lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW)]))
    df = (df.withColumn("lines", F.filter(F.split("whole", "\n"), lambda s: F.btrim(s, F.lit(SPACES)) != ""))
          .withColumn("windows", F.when(F.size("hashes") >= WINDOW, windows)))
    # Windows that occur twice lie side by side once sorted; most texts have none and skip this.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("sorted", k)["h"] == x["h"], F.lit(False))
    df = df.withColumn("repeated", F.sort_array(F.transform(
        F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])))
    # Each repeated window covers its words up to the next one's start.
    covered = F.aggregate(
        F.transform("repeated", lambda p, k: F.least(F.coalesce(F.get("repeated", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return df.select(
        "a", "b", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("whole") - F.length(F.regexp_replace("whole", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def ngram_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = 20_000) -> np.ndarray:
    """Log-ratio of every bucket's share in trusted documents to its share in all.

    ``trusted`` holds ids; at most ``max_trusted`` of them, chosen by hash, speak
    for the target. The corpus side counts every n-gram of every document. The
    result has a fixed number of entries whatever the corpus holds.
    """
    ids = (trusted.select("doc_id").filter("doc_id is not null").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).withColumn("trusted", F.lit(1)))
    marked = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
    words = _by_word(marked.select("trusted", _words(F.col("text")).alias("words"))).filter("word is not null")
    counts = (words.select("trusted", F.explode(F.array(*_buckets())).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))).collect()
    whole, target = np.full(len(FORMS) * BUCKETS, 0.01), np.zeros(len(FORMS) * BUCKETS)
    for bucket, n, n_trusted in counts:
        whole[bucket] += n
        target[bucket] += n_trusted
    if not target.any():  # nothing trusted: no n-gram speaks for or against a text
        return np.zeros(len(FORMS) * BUCKETS)
    # The target is mixed with 2 % of the corpus, so an n-gram it lacks costs the same at any size.
    share, prior = whole / whole.sum(), target.sum() / 50
    return np.log((target + prior * share) / (target.sum() + prior) / share)


def judge_quality(docs: DataFrame, ratios: np.ndarray, threshold: float = -0.2, text: str = "text") -> DataFrame:
    """Add the base counts, ``base_failed``, ``score`` and ``kept`` to every row.

    A text fails the base rules with under 10 words or over 20 % of its words in
    repeated windows; null and empty texts fail. Others are kept when ``score``,
    the mean log-ratios of their n-grams in each form added up, reaches ``threshold``.
    Input columns with these names are replaced.
    """
    # As a subquery's one value, the table stays out of the plan, which an expression per bucket would fill.
    table = docs.sparkSession.createDataFrame([(np.round(ratios / UNIT).astype(int).tolist(),)], "ratios array<long>").scalar()
    points = sum((table[bucket] for bucket in _buckets()[1:]), table[_buckets()[0]])
    words = _by_word(_counted(docs, text))
    # Equal texts make one row. Written out, it meets all their copies in a plain join, which can be split.
    texts = (words.groupBy("a", "b", *COUNTS)
             .agg(F.sum(F.when(F.col("word").isNotNull(), points)).alias("points"), F.count("word").alias("n")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = (texts.withColumn("base_failed", failed)
             .withColumn("score", F.when(F.col("n") > 0, F.col("points") * UNIT / (2 * F.col("n"))))
             .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= threshold, F.lit(False))))
    names = [*COUNTS, "base_failed", "score", "kept"]
    return _with_stats(docs, text, materialize(stats.select("a", "b", *names), "text-quality"), names)
