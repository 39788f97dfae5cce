"""Card splitting and listing fields against a DOM walk of the same stored pages."""

import os

import pytest
from pyspark.sql import functions as F

from supplymart.functions.markup import elements
from supplymart.operators import listings as listing_ops
from supplymart.sources import site_pages
from supplymart.sources.tables import read_table
from tests import dom_reader as ref
from tests.conftest import DATA_ROOT


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cards_match_dom(spark, scale):
    pages = read_table(spark, os.path.join(DATA_ROOT, scale), "site_pages")
    got = {(r.page_id, r.position): r.listing_id for r in site_pages.extract_cards(pages).collect()}
    expected = {(row.page_id, at): card.attrs.get("data-listing-id")
                for row in pages.filter(F.col("http_status") == 200).select("page_id", "html").collect()
                for at, card in enumerate(ref.cards(row.html), start=1)}
    assert got == expected


PRICE_CASES = [
    # Hand-made card fragments.
    ('<div class="card product-item"><span class="price">&#8377;1,088.50</span></div>', "1088.50"),
    ('<div class="card product-item"><span class="price">N/A</span><b class="sellingPrice">INR 88.50</b></div>', None),
    ('<div class="card product-item"><span class="pricing-block" data-price-paise="8850"></span></div>', "88.50"),
    ('<div class="card product-item"><span class="pricing-block" data-price-paise="88.5"></span></div>', None),
    ('<div class="card product-item"><span class="pricing-block"></span><div class="amt"><em>Rs.</em> 88.50</div></div>', "88.50"),
    ('<div class="card product-item"><div class="amt"><em>Rs.</em> 88 <small>incl. taxes</small></div></div>', None),
    ('<div class="card product-item"><b class="sellingPrice">INR 229.86</b></div>', "229.86"),
    ('<div class="card product-item"><span class="price">,</span></div>', None),
    ('<div class="card product-item"><p>no price</p></div>', None),
    ('<div class="card product-item"><span class="price"><span>R</span>88.50</span></div>', "88.50"),
    ('<div class="card product-item"><span class="price">1<b>0</b>9</span></div>', "109.00"),
    ('<div class="card product-item"><div class="amt"><div>Rs.</div><div>7.25</div></div></div>', "7.25"),
    ('<div class="card product-item"><span data-class="price">5</span></div>', None),
    ('<div class="card product-item"><!-- <span class="price">5</span> --></div>', None),
]


@pytest.mark.parametrize("html,expected", PRICE_CASES)
def test_price_cascade(spark, html, expected):
    df = spark.createDataFrame([(html,)], "card_html string")
    value = df.select(listing_ops.card_price(F.col("card_html"))).collect()[0][0]
    assert (None if value is None else str(value)) == expected


def test_availability_and_muted_separators(spark):
    card = ('<div class="card product-item" data-listing-id="9"><a href="/p/9.html"><strong> Acme Oats 400G </strong></a>'
            '<div class="muted">Shop . 400 g . Staples</div>'
            '<div class="muted">MRP &#8377;1,150 &middot; Currently unavailable &middot; rated 4.2 (31)</div>'
            '<div class="muted">Last seen: 2026-06-25</div></div>')
    out_of_stock = card
    in_stock = card.replace("Currently unavailable", "In stock")
    wording = card.replace("Currently unavailable", "Out of stock")
    rows = [(1, "/x", "mumbai", 1, "9", c) for c in (out_of_stock, in_stock, wording)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, city string, position int, listing_id string, "
                                     "card_html string")
    got = [r.asDict() for r in listing_ops.extract_listings(df).collect()]
    assert [g["availability"] for g in got] == ["OUT_OF_STOCK", "IN_STOCK", None]
    assert got[0]["title_raw"] == "Acme Oats 400G" and got[0]["pack_size_raw"] == "400 g"
    assert str(got[0]["mrp_inr"]) == "1150.00" and got[0]["rating_count"] == 31


def test_cards_end_at_their_own_closing_tag():
    card = '<div class="card product-item" data-listing-id="{}"><div><div>{}</div></div></div>'
    page = (f'<div><!-- {card.format(0, "x")} --><div data-class="product-item">no</div>{card.format(1, "a")} between '
            f'{card.format("2&amp;3", "b")}</div><span class="price">5.00</span>')
    assert site_pages.split_cards(page) == [{"listing_id": "1", "card_html": card.format(1, "a")},
                                            {"listing_id": "2&3", "card_html": card.format("2&amp;3", "b")}]


def test_cards_inside_cards_and_without_closing_tags():
    page = '<div class="product-item">a<div class=product-item>b</div>c</div><DIV class="x product-item">d<p>e'
    assert [c["card_html"] for c in site_pages.split_cards(page)] == [
        '<div class="product-item">ac</div>', "<div class=product-item>b</div>", '<DIV class="x product-item">d<p>e']
    many = site_pages.split_cards('<div class="product-item">' * 3000)
    assert len(many) == 3000 and {c["card_html"] for c in many} == {'<div class="product-item">'}
    assert site_pages.split_cards("") == site_pages.split_cards("</div><p") == []


def test_markup_of_any_length_is_read_in_linear_time():
    found = elements("<div>" * 80_000 + "</b>" * 80_000)
    assert len(found) == 80_000 and {e.end for e in found} == {80_000 * 9}
