"""Stored competitor web pages: crawl rules, page lists and product cards.

Nothing here fetches anything: the input is the table of stored pages
(``page_id, url, city, fetched_at, http_status, html``). Robots rules, the
listing-page list and the split of a page into product cards are all
DataFrame jobs, so they run per page, in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from supplymart.functions.markup import elements
from supplymart.functions.text import unicode_trim

ROBOTS_URL = "/robots.txt"

# A product card is a div whose class list holds this token.
CARD_CLASS = "product-item"
# "Page X of N" on a listing page (any case, any white space between words, also as an entity).
_SPACE = r"(?:\s|&nbsp;|&#160;|&#xA0;)+"
PAGE_COUNT = rf"(?iU)page{_SPACE}[0-9]+{_SPACE}of{_SPACE}([0-9]+)"


def latest_per_url(pages: DataFrame) -> DataFrame:
    """Keep the latest fetch of each URL (ties go to the larger page id).

    A window partitioned by URL: one shuffle, and each partition holds only the
    fetches of the same page.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages.withColumn("_fetch_rank", F.row_number().over(w)).filter("_fetch_rank = 1") \
        .drop("_fetch_rank")


RULE_TYPE = "array<struct<allow:boolean,value:string>>"


def robots_rules(pages: DataFrame, agent: str = "*") -> Column:
    """Allow and Disallow rules of the group for ``agent`` in the latest robots page.

    One array in file order, as a subquery that any query over URLs can use: the
    rules come from a single file, so every task holds them and tests its URLs in
    place. Null without a robots page. An empty Disallow value is dropped. A group
    starts at a User-agent line that does not follow another User-agent line; blank
    and comment-only lines are ignored.
    """
    robots = (pages.filter((F.col("url") == ROBOTS_URL) & (F.col("http_status") == 200))
              .agg(F.max_by("html", F.struct("fetched_at", "page_id")).alias("html")))

    def parse(line):
        text = unicode_trim(F.regexp_replace(line, r"#.*$", ""))
        return F.struct(F.lower(unicode_trim(F.regexp_extract(text, r"^([^:]*):", 1))).alias("field"),
                        unicode_trim(F.regexp_extract(text, r"^[^:]*:(.*)$", 1)).alias("value"),
                        (text != "").alias("used"))

    def step(acc, x):
        is_agent = x["field"] == "user-agent"
        starts_or_joins = F.when(acc["in_agents"], acc["star"] | (x["value"] == agent)).otherwise(x["value"] == agent)
        star = F.when(x["used"] & is_agent, starts_or_joins).otherwise(acc["star"])
        keep = (x["used"] & x["field"].isin("allow", "disallow") & acc["star"]
                & ~((x["field"] == "disallow") & (x["value"] == "")))
        rule = F.struct((x["field"] == "allow").alias("allow"), x["value"].alias("value"))
        return F.struct(F.when(x["used"], is_agent).otherwise(acc["in_agents"]).alias("in_agents"),
                        star.alias("star"),
                        F.when(keep, F.array_append(acc["rules"], rule)).otherwise(acc["rules"]).alias("rules"))

    start = F.struct(F.lit(False).alias("in_agents"), F.lit(False).alias("star"),
                     F.array().cast(RULE_TYPE).alias("rules"))
    lines = F.transform(F.split("html", r"\r?\n|\r"), parse)
    return robots.select(F.aggregate(lines, start, step)["rules"]).scalar()


def keep_allowed(pages: DataFrame, rules: Column) -> DataFrame:
    """Rows whose URL the rules allow: the first rule that begins it, in file order, decides."""
    matching = F.filter("_rules", lambda rule: F.startswith(F.col("url"), rule["value"]))
    allowed = F.coalesce(F.try_element_at(matching, F.lit(1))["allow"], F.lit(True))
    return pages.withColumn("_rules", rules).filter(allowed).drop("_rules")


def filter_allowed_urls(pages: DataFrame) -> DataFrame:
    """Distinct stored URLs (other than the robots page) that the rules allow."""
    urls = pages.filter(F.col("url") != ROBOTS_URL).select("url")
    return keep_allowed(urls, robots_rules(pages)).distinct()


def page_count(html: Column) -> Column:
    """N of the first "page X of N"; 1 when absent."""
    return F.coalesce(F.regexp_extract(html, PAGE_COUNT, 1).try_cast("int"), F.lit(1))


def expand_page_urls(pages: DataFrame) -> DataFrame:
    """One row per first listing page and page number 1..N, with the page's URL.

    First pages are the latest successful fetches of each city's ``…/index.html``. N is
    read from "page X of N" on the first page; page k > 1 lives at
    ``index_p<k>.html`` beside ``index.html``.
    """
    first = pages.filter((F.col("http_status") == 200) & F.col("city").isNotNull()
                         & F.col("url").endswith("/index.html") & ~F.col("url").contains("?"))
    # The count is read before pages are compared, so no HTML is shuffled.
    counted = latest_per_url(first.select("url", "page_id", "fetched_at", "city", page_count(F.col("html")).alias("_n")))
    expanded = counted.select("city", F.col("url").alias("first_url"),
                              F.explode(F.sequence(F.lit(1), F.greatest("_n", F.lit(1)))).alias("page"))
    base = F.regexp_replace("first_url", r"index\.html$", "")
    url = F.when(F.col("page") == 1, F.col("first_url")).otherwise(
        F.concat(base, F.lit("index_p"), F.col("page").cast("string"), F.lit(".html")))
    return expanded.select("city", "first_url", F.col("page").cast("int"), url.alias("url"))


def split_cards(html: str) -> list[dict]:
    """Product cards of a page in document order: ``listing_id`` and ``card_html``.

    A card ends at its own closing tag. One inside another is a card of its own and
    is left out of the outer one's markup.
    """
    cards = [e for e in elements(html) if e.tag == "div" and e.has_class(CARD_CLASS)]
    found = []
    for i, card in enumerate(cards, start=1):
        markup, at = "", card.start
        while i < len(cards) and cards[i].start < card.end and at < card.end:
            if cards[i].start >= at:
                markup, at = markup + html[at:cards[i].start], cards[i].end
            i += 1
        found.append({"listing_id": card.attribute("data-listing-id"), "card_html": markup + html[at:card.end]})
    return found


_CARDS = pa.list_(pa.struct([("listing_id", pa.string()), ("card_html", pa.string())]))


@F.arrow_udf(from_arrow_type(_CARDS))
def _cards(html: pa.Array) -> pa.Array:
    # Only one page at a time is a Python object: a batch holds thousands.
    return pa.chunked_array([pa.array([split_cards(page.as_py() or "")], _CARDS) for page in html], _CARDS).combine_chunks()


def extract_cards(pages: DataFrame, split: Callable[[str], Column] = _cards) -> DataFrame:
    """One row per product card of every successful page, in document order.

    ``split`` makes an array of cards from a column with markup; what else it reads
    from a card becomes a column too.
    """
    cards = (pages.filter(F.col("http_status") == 200)
             .select("page_id", "url", "city", F.posexplode(split("html")).alias("_pos", "_card")))
    return cards.select("page_id", "url", "city", (F.col("_pos") + 1).alias("position"), "_card.*")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
