"""Robots rules, page lists and crawlable pages on hand-built stored pages."""

import datetime as dt

from supplymart.plans.listings import crawlable_pages
from supplymart.sources import site_pages

PAGE_DDL = "page_id bigint, url string, city string, fetched_at timestamp, http_status int, html string"

# Robots file made up for the test: two groups, comments, an empty Disallow.
ROBOTS = """# comment
User-agent: somebot
Disallow: /

User-agent: other
User-agent: *
Allow: /city/mumbai/archive/open/
Disallow: /city/mumbai/archive/
Disallow:
Disallow: /admin
"""


def _pages(spark, rows):
    t = dt.datetime(2026, 7, 1)
    return spark.createDataFrame([(i, u, c, t + dt.timedelta(minutes=i), s, h) for i, (u, c, s, h) in
                                  enumerate(rows, start=1)], PAGE_DDL)


def test_robots_first_matching_rule_wins(spark):
    pages = _pages(spark, [("/robots.txt", None, 200, ROBOTS), ("/city/mumbai/archive/x.html", "mumbai", 200, ""),
                           ("/city/mumbai/archive/open/y.html", "mumbai", 200, ""), ("/admin?x=1", None, 200, ""),
                           ("/about.html", None, 200, ""), ("/Admin", None, 200, "")])
    allowed = {r.url for r in site_pages.filter_allowed_urls(pages).collect()}
    assert allowed == {"/city/mumbai/archive/open/y.html", "/about.html", "/Admin"}


def test_no_robots_page_allows_everything(spark):
    pages = _pages(spark, [("/a.html", None, 200, ""), ("/robots.txt", None, 404, "Disallow: /")])
    assert {r.url for r in site_pages.filter_allowed_urls(pages).collect()} == {"/a.html"}


def test_expand_page_urls_and_crawlable(spark):
    first = '<p class="muted">Page 1  of\n3</p><div class="card product-item" data-listing-id="1"></div>'
    pages = _pages(spark, [("/robots.txt", None, 200, "User-agent: *\nDisallow: /city/x/archive/"),
                           ("/city/x/s00/index.html", "x", 200, first),
                           ("/city/x/s00/index_p2.html", "x", 200, ""),
                           ("/city/x/s00/index_p9.html", "x", 200, ""),
                           ("/city/x/s00/index.html?p=2", "x", 200, first),
                           ("/city/x/archive/s00/index.html", "x", 200, first),
                           ("/city/y/s00/index.html", "y", 200, "no count here"),
                           ("/city/y/s00/index_p2.html", "y", 404, ""),
                           ("/city/z/s00/index.html", "z", 200, "Page\u00a01 of&nbsp;2")])
    urls = {(r.first_url, r.page, r.url) for r in site_pages.expand_page_urls(pages).collect()}
    assert ("/city/x/s00/index.html", 3, "/city/x/s00/index_p3.html") in urls
    assert ("/city/y/s00/index.html", 1, "/city/y/s00/index.html") in urls
    assert len([u for u in urls if u[0] == "/city/x/s00/index.html"]) == 3
    assert len([u for u in urls if u[0] == "/city/z/s00/index.html"]) == 2
    crawl = {r.url for r in crawlable_pages(pages).collect()}
    assert crawl == {"/city/x/s00/index.html", "/city/x/s00/index_p2.html", "/city/y/s00/index.html",
                     "/city/z/s00/index.html"}


def test_cards_positions_and_ids(spark):
    html = ('<div class="card product-item" data-listing-id="1">a</div>'
            '<div class="product-item-wide">not a card</div><div class="x product-item y">b</div>')
    pages = _pages(spark, [("/p", "x", 200, html), ("/q", "x", 404, html)])
    cards = [(r.position, r.listing_id) for r in site_pages.extract_cards(pages).orderBy("position").collect()]
    assert cards == [(1, "1"), (2, None)]
