"""Removal of runs of lines that an earlier place of the corpus already holds.

Each document is a sequence of line ids. As in the construction of a suffix
array by prefix doubling, the start of every suffix is named at lengths 1, 2,
4, ...: a name joins the names of its two halves, so equal names mean equal
runs. A name is a 64-bit hash instead of a place in a global sort, which lets
each document do its doubling alone; only the last step needs a shuffle.

For every suffix, the shortest run from its start with ``min_chars`` characters
gets a name made of those dyadic parts. Suffixes with one name form an interval
whose longest common prefix is at least that run. All members but the earliest
(by id, then place) lose the run's lines. Every repeated run of that size is a
union of such runs, so whole maximal runs go and the earliest copy of each line
stays.

Shorter runs are judged by how they repeat: from ``MIN_WORDS`` words on, one that
several documents hold is boilerplate and goes too. Inside a single document
it may be a refrain or a table's cells, and stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.functions.lineage import materialize

MIN_WORDS = 3

# A word has a letter or digit, so rows of brackets or dashes are none. Scripts without
# spaces count two signs as a word.
_SIGN = r"[\p{L}\p{N}]"
_NEXT = r"\S*+[^\p{L}\p{N}]*+" + _SIGN
_UNSPACED = r"(?:[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*+)"


def _words(line: Column) -> Column:
    """Number of words of a line, counted up to MIN_WORDS."""
    count = F.when(line.rlike(_SIGN), 1).otherwise(0)
    for n in range(2, MIN_WORDS + 1):
        count = F.when(line.rlike(f"{_SIGN}(?:{_NEXT}){{{n - 1}}}|{_UNSPACED}{{{2 * n}}}"), n).otherwise(count)
    return count


def _doubled(level: str, n: int) -> Column:
    """Names and sizes of runs of ``2 * n`` lines from those of ``n`` lines."""

    def join(x: Column, i: Column) -> Column:
        after = F.get(F.col(level), i + n)
        return F.struct(F.when(after.isNotNull(), F.xxhash64(x["name"], after["name"])).alias("name"),
                        (x["chars"] + after["chars"]).alias("chars"), (x["words"] + after["words"]).alias("words"))

    return F.transform(level, join)


def _lengthened(runs: str, level: str, n: int, size: str, least: int) -> Column:
    """Each run with ``n`` more lines, where its ``size`` stays below ``least`` with them."""

    def extend(run: Column, i: Column) -> Column:
        after = F.get(F.col(level), i + run["n"])
        total = run["size"] + after[size]
        return F.when(total < least, F.struct(
            (run["n"] + n).alias("n"), total.alias("size"), F.xxhash64(run["name"], after["name"]).alias("name"),
        )).otherwise(run)

    return F.transform(runs, extend)


def _line_runs(texts: DataFrame, min_chars: int) -> DataFrame:
    """Add ``runs``: for each suffix, the first and last line and the name of its
    shortest run of ``min_chars``, and of its shortest run of MIN_WORDS where that
    ends earlier (``brief``). Lines without characters are passed over."""
    df = texts.withColumn("lines", F.filter(
        F.transform(F.split("text", "\n"), lambda s, i: F.struct(F.trim(s).alias("line"), i.alias("at"))),
        lambda x: x["line"] != ""))
    # A line of min_chars is a run by itself, whatever its words.
    df = df.withColumn("level0", F.transform("lines", lambda x: F.struct(
        F.xxhash64(x["line"]).alias("name"), F.length(x["line"]).alias("chars"),
        F.when(F.length(x["line"]) >= min_chars, MIN_WORDS).otherwise(_words(x["line"])).alias("words"))))
    # A line has one character at least, so runs of min_chars lines are long enough.
    levels = max(1, (min_chars - 1).bit_length())
    for k in range(1, levels):
        df = df.withColumn(f"level{k}", _doubled(f"level{k - 1}", 1 << k - 1))
    for runs, size, least in (("long", "chars", min_chars), ("brief", "words", MIN_WORDS)):
        df = df.withColumn(runs, F.transform("level0", lambda x: F.struct(
            F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("name"))))
        for k in reversed(range(levels)):
            df = df.withColumn(runs, _lengthened(runs, f"level{k}", 1 << k, size, least))

    def complete(run: Column, i: Column, brief: bool) -> Column:
        last = i + run["n"]
        return F.struct(F.get("lines", i)["at"].alias("first"), F.get("lines", last)["at"].alias("last"),
                        F.xxhash64(run["name"], F.get("level0", last)["name"]).alias("name"), F.lit(brief).alias("brief"))

    found = F.concat(F.transform("long", lambda run, i: complete(run, i, False)), F.transform(
        "brief", lambda run, i: F.when(run["n"] < F.get("long", i)["n"], complete(run, i, True))))
    return df.withColumn("runs", F.filter(found, lambda r: r["last"].isNotNull()))


def repeated_lines(docs: DataFrame, min_chars: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, ``digest``, ``removed``): line numbers from 0 that each document loses."""
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    # The outer form keeps the optimizer from copying the whole column into a filter below it.
    runs = _line_runs(texts, min_chars).select("id", "digest", F.inline_outer("runs"))
    runs = materialize(runs.filter(F.col("name").isNotNull()), "line-runs")
    place = F.struct("id", "digest", "first")
    document = lambda at: F.struct(f"{at}.id", f"{at}.digest")
    earliest = (runs.groupBy("name", "brief").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                .filter(F.when(F.col("brief"), ~document("earliest").eqNullSafe(document("latest")))
                        .otherwise(~F.col("earliest").eqNullSafe(F.col("latest")))).select("name", "earliest"))
    return (runs.join(earliest, "name").filter(~place.eqNullSafe(F.col("earliest")))
            .groupBy("id", "digest")
            .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 50, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Delete later copies of line runs with ``min_chars`` characters or more, and of
    shorter ones with MIN_WORDS words or more that several documents hold.

    Lines are compared without white space at their ends. Every row stays: a
    text that held nothing new is empty afterwards, and a text without repeats
    is unchanged. ``n_removed_lines`` counts what went. Null texts stay null.
    Rows that share id and text count as one document, and null ids come before
    all others. Columns of the input named ``n_removed_lines`` are replaced.
    """
    removed = repeated_lines(docs, min_chars, doc_id, text)
    # Named through their own table, these columns may also be columns of the input.
    id_, digest, numbers = removed["id"], removed["digest"], removed["removed"]
    lines = F.split(docs[text], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
    new = {"n_removed_lines": F.coalesce(F.size(numbers), F.lit(0)).cast("long"),
           text: F.when(numbers.isNull(), docs[text])
           .otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))}
    names = [*docs.columns, *({"n_removed_lines"} - set(docs.columns))]
    return (docs.join(removed, docs[doc_id].eqNullSafe(id_) & (F.xxhash64(docs[text]) == digest), "left")
            .select(*[new[c].alias(c) if c in new else docs[f"`{c}`"] for c in names]))
