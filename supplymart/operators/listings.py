"""Competitor listings from product cards: price cascade and listing fields.

Cards come from ``sources.site_pages.extract_cards``. One Arrow-batched function
finds a card's elements and returns their texts, with entities decoded (otherwise
``&#8377;88`` would read as 8377). Numbers, dates and parts are read from those
texts by JVM-side expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from supplymart.functions.arith import to_decimal
from supplymart.functions.markup import elements
from supplymart.functions.text import nullif_empty, unicode_trim
from supplymart.sources.site_pages import extract_cards, split_cards

LISTING_COLUMNS = ["url", "position", "listing_id", "city", "title_raw", "retailer", "pack_size_raw",
                   "category", "price_inr", "mrp_inr", "availability", "rating", "rating_count",
                   "last_seen", "product_url"]

# Availability phrases, tested case-insensitively in this order.
OUT_OF_STOCK_PHRASE = "unavailable"
IN_STOCK_PHRASE = "in stock"

# Where a card may show its price. The first that is present decides, even when it yields no number.
PRICE_MARKUPS = {
    "span": lambda e: e.tag == "span" and e.has_class("price"),
    "paise": lambda e: e.tag == "span" and e.has_class("pricing-block") and e.attribute("data-price-paise") is not None,
    "amount": lambda e: e.tag == "div" and e.has_class("amt"),
    "selling": lambda e: e.tag == "b" and e.has_class("sellingPrice"),
}


def read_card(card_html: str) -> dict:
    """Texts of a card's parts; those that it lacks are None."""
    found = elements(card_html)
    anchors = [e for e in found if e.tag == "a"]
    title = next((e for e in found if e.tag == "strong" and any(a.start < e.start < a.end for a in anchors)), None)
    kind, price = next(((k, e) for k, fits in PRICE_MARKUPS.items() for e in found if fits(e)), (None, None))
    return {
        "title": title and title.text(),
        "href": anchors[0].attribute("href") if anchors else None,
        "price_markup": kind,
        "price": price and (price.attribute("data-price-paise") if kind == "paise" else price.text()),
        "muted": [e.text() for e in found if e.tag == "div" and e.has_class("muted")][:3],
    }


_PARTS = pa.struct([(c, pa.string()) for c in ("title", "href", "price_markup", "price")] + [("muted", pa.list_(pa.string()))])


@F.arrow_udf(from_arrow_type(_PARTS))
def card_parts(card_html: pa.Array) -> pa.Array:
    return pa.array([read_card(card.as_py() or "") for card in card_html], _PARTS)


_READ_CARDS = pa.list_(pa.struct([("listing_id", pa.string()), ("card_html", pa.string()), ("_card", _PARTS)]))
# Pages whose cards are handed on together.
PAGES = 16


@F.arrow_udf(from_arrow_type(_READ_CARDS))
def _read_cards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for html in batches:
        for at in range(0, len(html), PAGES):
            yield pa.array([[card | {"_card": read_card(card["card_html"])} for card in split_cards(page.as_py() or "")]
                            for page in html[at:at + PAGES]], _READ_CARDS)


def read_cards(pages: DataFrame) -> DataFrame:
    """Product cards of the pages with their parts, for ``extract_listings``.

    Pages are split and cards read by one function, as a second one would take a second
    Python worker for every task.
    """
    return extract_cards(pages, _read_cards)


def _first_number(text: Column, pattern: str) -> Column:
    found = F.regexp_extract(text, pattern, 0)
    return to_decimal(nullif_empty(F.regexp_replace(found, ",", "")))


_NUMBER = r"[0-9,]+\.?[0-9]*"
_DECIMAL_NUMBER = r"[0-9,]+\.[0-9]+"


def _price(parts: Column) -> Column:
    text, markup = parts["price"], parts["price_markup"]
    paise = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"),
                   (unicode_trim(text).try_cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
    return (F.when(markup == "paise", paise)
            .when(markup == "amount", _first_number(text, _DECIMAL_NUMBER))
            .otherwise(_first_number(text, _NUMBER)))


def card_price(card: Column) -> Column:
    """Selling price in rupees from the first price markup present on the card.

    1. ``span.price``: the first number in its text.
    2. ``span.pricing-block`` with ``data-price-paise``: that integer / 100.
    3. ``div.amt``: the first number with a decimal point in its text.
    4. ``b.sellingPrice``: the first number in its text.
    """
    return _price(card_parts(card))


def extract_prices(cards: DataFrame) -> DataFrame:
    """Add ``price_inr`` to each card."""
    return cards.withColumn("price_inr", card_price(F.col("card_html")))


_MRP = r"(?U)MRP\s*₹\s*([0-9,]+\.?[0-9]*)"
_RATING = r"(?U)rated\s*([0-9.]+)\s*\(([0-9]+)\)"
_ISO_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def extract_listings(cards: DataFrame, keep_card: bool = False) -> DataFrame:
    """The listing of each card: ids, title, URL, price and the three muted blocks.

    First muted block: retailer, pack size and category, split on ``" . "`` or,
    failing that, on ``·`` (all null with fewer than three parts). Second: MRP,
    availability and rating. Third: the last-seen date.
    """
    keep = [c for c in cards.columns if c in ("page_id", "fetched_at")]
    if keep_card:
        keep.append("card_html")
    # Stage the projection so that each intermediate is computed once per card.
    parts = F.col("_card")
    read = cards if "_card" in cards.columns else cards.withColumn("_card", card_parts("card_html"))
    staged = read.select(
        "url", "position", "listing_id", "city", *keep, parts["title"].alias("title_raw"),
        _price(parts).alias("price_inr"), parts["href"].alias("product_url"),
        *[F.try_element_at(parts["muted"], F.lit(i)).alias(f"_b{i}") for i in (1, 2, 3)])
    dotted = F.split(F.col("_b1"), r" \. ")
    middot = F.split(F.col("_b1"), "·")
    parts = F.transform(F.when(F.size(dotted) > 1, dotted).otherwise(middot), lambda p: unicode_trim(p))
    staged = staged.select("*", parts.alias("_parts"),
                           F.coalesce(F.col("_b2"), F.lit("")).alias("_second"),
                           F.regexp_extract(F.col("_b2"), _RATING, 1).alias("_rating"),
                           F.regexp_extract(F.col("_b2"), _RATING, 2).alias("_rating_count"))
    has_three = F.coalesce(F.size("_parts") >= 3, F.lit(False))
    second = F.col("_second")
    lowered = F.lower(second)
    mrp = F.when(second.rlike(_MRP), _first_number(F.regexp_extract(second, _MRP, 1), _NUMBER))
    availability = (F.when(lowered.contains(OUT_OF_STOCK_PHRASE), "OUT_OF_STOCK")
                    .when(lowered.contains(IN_STOCK_PHRASE), "IN_STOCK"))
    has_rating = F.col("_rating") != ""
    last_seen = F.when(F.col("_b3").rlike(_ISO_DATE),
                       F.regexp_extract(F.col("_b3"), _ISO_DATE, 1).try_cast("date"))
    return staged.select(
        "url", "position", "listing_id", "city", "title_raw",
        F.when(has_three, F.col("_parts")[0]).alias("retailer"),
        F.when(has_three, F.col("_parts")[1]).alias("pack_size_raw"),
        F.when(has_three, F.col("_parts")[2]).alias("category"),
        "price_inr", mrp.alias("mrp_inr"), availability.alias("availability"),
        F.when(has_rating, F.col("_rating").try_cast("double")).alias("rating"),
        F.when(has_rating, F.col("_rating_count").try_cast("int")).alias("rating_count"),
        last_seen.alias("last_seen"), "product_url", *keep,
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
