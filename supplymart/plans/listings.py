"""Jobs over the stored competitor pages: crawl list, listings, matches and price gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.functions.checks import check_row, union_checks
from supplymart.functions.lineage import materialize
from supplymart.functions.ranking import top_n
from supplymart.operators import listings as listing_ops
from supplymart.operators import matching, pricing
from supplymart.sources import site_pages
from supplymart.sources.marts import MartBuild, mart_root, report_checks
from supplymart.sources.tables import Tables

MATCHES = "competitor_listings_matched_all"


# ---------------------------------------------------------------- operators on DataFrames

def readable_pages(pages: DataFrame) -> DataFrame:
    """City pages that were fetched, have no query string and are allowed by the robots rules."""
    fetched = pages.filter((F.col("http_status") == 200) & F.col("city").isNotNull() & ~F.col("url").contains("?"))
    return site_pages.keep_allowed(fetched, site_pages.robots_rules(pages))


def crawlable_pages(pages: DataFrame) -> DataFrame:
    """Listing pages that a polite crawl reads (``url``, ``page_id``): the latest fetch of each.

    A readable page qualifies when it is a first listing page or one of the page URLs
    listed from a first page. No HTML is shuffled.
    """
    listed = site_pages.expand_page_urls(pages).select("url").distinct().withColumn("_listed", F.lit(True))
    chosen = (readable_pages(pages).select("url", "page_id", "fetched_at").join(listed, "url", "left")
              .filter(F.col("url").endswith("index.html") | F.col("_listed").isNotNull()))
    return site_pages.latest_per_url(chosen).select("url", "page_id")


def competitor_listings(pages: DataFrame) -> DataFrame:
    """One listing per product card of the crawlable pages, keyed by (url, position).

    Listings are extracted where their page lies; only these small rows are then
    joined to the chosen pages.
    """
    listings = listing_ops.extract_listings(listing_ops.read_cards(readable_pages(pages)))
    return listings.join(crawlable_pages(pages), ["url", "page_id"], "left_semi").select(*listing_ops.LISTING_COLUMNS)


def listing_field_checks(listings: DataFrame) -> DataFrame:
    """Missing titles, and missing prices overall, by city and by availability."""
    no_price = F.col("price_inr").isNull()
    titles = listings.agg(*check_row(
        "missing_title", "all",
        F.count_if(F.col("title_raw").isNull() | (F.col("title_raw") == "")), F.count(F.lit(1))))
    sets = (listings.groupingSets([[], ["city"], ["availability"]], "city", "availability")
            .agg(F.count_if(no_price).alias("failed"), F.count(F.lit(1)).alias("total"),
                 F.grouping_id().alias("_gid")))
    # grouping_id bits: city is bit 1, availability bit 0 (1 = rolled up).
    group = (F.when(F.col("_gid") == 3, F.lit("all"))
             .when(F.col("_gid") == 1, F.concat(F.lit("city:"), F.coalesce("city", F.lit("null"))))
             .otherwise(F.concat(F.lit("availability:"), F.coalesce("availability", F.lit("null")))))
    prices = sets.select(*check_row("missing_price", group, F.col("failed"), F.col("total")))
    return union_checks(titles, prices)


def match_rate_checks(matches: DataFrame) -> DataFrame:
    """Match rate, and unmatched listings by reason."""
    unmatched = F.col("matched_product_id").isNull()
    overall = matches.agg(*check_row("unmatched", "all", F.count_if(unmatched), F.count(F.lit(1))))
    # One row per match reason (matched rows share one): a window over these few
    # rows supplies the total of all listings.
    per_reason = (matches.groupBy(unmatched.alias("_unmatched"),
                                  F.when(unmatched, F.col("match_reason")).alias("_reason"))
                  .agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_total", F.sum("_n").over(Window.partitionBy())))
    by_reason = (per_reason.filter("_unmatched")
                 .select(*check_row("unmatched", F.col("_reason"), F.col("_n"), F.col("_total"))))
    return union_checks(overall, by_reason)


def match_quality_checks(matches: DataFrame, gaps: DataFrame, position: DataFrame,
                         city: str = pricing.PRICE_CITY) -> DataFrame:
    """Match rate, unmatched listings by reason, MRP mismatches, top SKUs without a city price."""
    mismatch = gaps.agg(*check_row("mrp_mismatch", "all", F.count_if(F.col("mrp_mismatch_flag")),
                                   F.count(F.lit(1))))
    no_price = position.agg(*check_row("top_sku_without_city_price", city,
                                       F.count_if(F.col("lowest_observed_price_inr").isNull()),
                                       F.count(F.lit(1))))
    return union_checks(match_rate_checks(matches), mismatch, no_price)


def sample_failing_cards(pages: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` cards (by url, position) of the crawlable pages whose listing has no price."""
    listings = listing_ops.extract_listings(listing_ops.read_cards(readable_pages(pages)), keep_card=True)
    failing = (listings.filter(F.col("price_inr").isNull())
               .join(crawlable_pages(pages), ["url", "page_id"], "left_semi"))
    ranked = top_n(failing, [F.col("url").asc(), F.col("position").asc()], n)
    return ranked.select("rank", "url", "position", "listing_id", "card_html")


def materialized_listings(tables: Tables) -> DataFrame:
    """The competitor listings, computed once into the shared checkpoint folder.

    Matching reads the listings several times (brand tagging, blocking, the
    join back); reading them back from a written table keeps the crawl and
    extraction from running again for each read.
    """
    return materialize(competitor_listings(tables.site_pages), "competitor_listings")


class PriceGapRun:
    """The matching pipeline of one source folder, computed once and reused.

    Matches feed the price gaps, the lowest prices, the price position and the
    checks; they are written once to the shared checkpoint folder, so the
    scoring UDF runs once per run and no executor memory stays pinned.
    """

    def __init__(self, tables: Tables, city: str = pricing.PRICE_CITY, n: int = pricing.TOP_SKUS):
        self.tables = tables
        self.listings = materialized_listings(tables)
        self.matches = materialize(matching.match_listings(self.listings, tables.products), "matches")
        self.gaps = pricing.price_gap(self.matches, tables.products)
        self.lowest = pricing.lowest_observed_price(self.gaps, city)
        self.top = pricing.top_skus_by_value(tables.order_lines, n)
        self.position = pricing.price_position(self.top, tables.products, self.lowest)


# ---------------------------------------------------------------- jobs (spark, folder)

def expand_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing-page URL to crawl, from each city's first page."""
    return site_pages.expand_page_urls(Tables(spark, base_dir).site_pages)


def filter_allowed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored URLs the robots rules allow."""
    return site_pages.filter_allowed_urls(Tables(spark, base_dir).site_pages)


def extract_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product cards of every successful stored page."""
    return site_pages.extract_cards(Tables(spark, base_dir).site_pages)


def extract_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card's selling price from the first price markup present."""
    cards = site_pages.extract_cards(Tables(spark, base_dir).site_pages)
    return listing_ops.extract_prices(cards).select("page_id", "position", "listing_id", "price_inr")


def competitor_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw competitor listing table (one row per card of the crawlable pages)."""
    return competitor_listings(Tables(spark, base_dir).site_pages)


def clean_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing titles without marketing noise."""
    rows = matching.clean_titles(competitor_listings(Tables(spark, base_dir).site_pages))
    return rows.select("url", "position", "title_raw", "title_clean")


def parse_pack_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pack sizes split into value and unit."""
    rows = matching.parse_pack_sizes(competitor_listings(Tables(spark, base_dir).site_pages))
    return rows.select("url", "position", "pack_size_raw", "pack_value", "pack_uom")


def tag_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue brand that begins each listing's cleaned title."""
    t = Tables(spark, base_dir)
    rows = matching.tag_brands(matching.clean_titles(materialized_listings(t)), t.products)
    return rows.select("url", "position", "title_clean", "brand")


def score_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing-product candidate pairs of the same brand and pack, with scores."""
    t = Tables(spark, base_dir)
    prepared = matching.prepare_listings(materialized_listings(t), t.products)
    return matching.score_candidates(prepared, t.products).select("url", "position", "product_id", "score")


def match_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best catalogue product (or the reason for none) for every listing.

    The matches are published as mart ``competitor_listings_matched_all``, and the match
    rate and the reasons for failures are logged.
    """
    t = Tables(spark, base_dir)
    with MartBuild(spark, mart_root(spark, base_dir)) as build:
        build.write(MATCHES, matching.match_listings(materialized_listings(t), t.products))
    report_checks(match_rate_checks(build.read(MATCHES)), "match_listings")
    return build.read(MATCHES).select(
        "url", "position", "listing_id", "city", "matched_product_id", "matched_sku_code",
        "matched_product_name", "match_score", "match_reason")


def competitor_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched listings with our MRP, the MRP check and the price gap."""
    return PriceGapRun(Tables(spark, base_dir)).gaps


def lowest_observed_price(spark: SparkSession, base_dir: str, city: str = pricing.PRICE_CITY) -> DataFrame:
    """Lowest validated competitor price per product in one city."""
    return PriceGapRun(Tables(spark, base_dir), city).lowest


def price_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top SKUs by order value against the lowest validated competitor price."""
    return PriceGapRun(Tables(spark, base_dir)).position


def competitor_price_index_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price gap per city and listing category over validated matches."""
    run = PriceGapRun(Tables(spark, base_dir))
    return pricing.competitor_price_index_by_city(run.gaps, run.listings)


def check_listing_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data checks on the extracted listings."""
    return listing_field_checks(materialized_listings(Tables(spark, base_dir)))


def check_match_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data checks on matching and price validation."""
    run = PriceGapRun(Tables(spark, base_dir))
    return match_quality_checks(run.matches, run.gaps, run.position)


def sample_failing_card_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first few raw cards whose listing has no price."""
    return sample_failing_cards(Tables(spark, base_dir).site_pages, n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the page list, which has an exact answer.

EXPAND_PAGE_URLS_SQL = r"""
WITH first AS (
  SELECT * FROM site_pages
  WHERE http_status = 200 AND city IS NOT NULL AND url LIKE '%/index.html' AND url NOT LIKE '%?%'
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
counted AS (
  SELECT city, url AS first_url,
         coalesce(TRY_CAST(regexp_extract(html, '(?i)page\s+(\d+)\s+of\s+(\d+)', 2) AS INTEGER), 1) AS n
  FROM first)
SELECT city, first_url, CAST(p AS INTEGER) AS page,
       CASE WHEN p = 1 THEN first_url
            ELSE regexp_replace(first_url, 'index\.html$', '') || 'index_p' || CAST(p AS VARCHAR) || '.html'
       END AS url
FROM (SELECT city, first_url, unnest(generate_series(1, greatest(n, 1))) AS p FROM counted)
"""

FILTER_ALLOWED_URLS_SQL = r"""
WITH robots AS (
  SELECT * FROM site_pages WHERE url = '/robots.txt' AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
arr AS (SELECT regexp_split_to_array(html, '\r?\n|\r') AS a FROM robots),
raw AS (SELECT i AS line_no, trim(regexp_replace(a[i], '#.*$', '')) AS line FROM arr, range(1, len(a) + 1) t(i)),
lines AS (
  SELECT line_no, lower(trim(regexp_extract(line, '^([^:]*):', 1))) AS field,
         trim(regexp_extract(line, '^[^:]*:(.*)$', 1)) AS value
  FROM raw WHERE line <> ''),
marked AS (
  SELECT *, field = 'user-agent' AS is_agent,
         CASE WHEN field = 'user-agent'
                   AND NOT coalesce(lag(field = 'user-agent') OVER (ORDER BY line_no), false)
              THEN 1 ELSE 0 END AS starts
  FROM lines),
grouped AS (SELECT *, SUM(starts) OVER (ORDER BY line_no) AS group_no FROM marked),
star AS (SELECT DISTINCT group_no FROM grouped WHERE is_agent AND value = '*'),
rules AS (
  SELECT g.line_no, g.field = 'allow' AS allow, g.value FROM grouped g JOIN star USING (group_no)
  WHERE g.field IN ('allow', 'disallow') AND NOT (g.field = 'disallow' AND g.value = '')),
urls AS (SELECT DISTINCT url FROM site_pages WHERE url <> '/robots.txt'),
first_rule AS (
  SELECT u.url, r.allow FROM urls u JOIN rules r ON starts_with(u.url, r.value)
  QUALIFY row_number() OVER (PARTITION BY u.url ORDER BY r.line_no) = 1)
SELECT u.url FROM urls u LEFT JOIN first_rule f ON f.url = u.url WHERE coalesce(f.allow, true)
"""
