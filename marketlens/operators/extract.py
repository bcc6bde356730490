"""Extraction jobs over saved HTML pages.

Each extractor parses every page once inside a Spark task (``mapInPandas``
over the pages table, one Arrow batch at a time) and emits flat rows of raw
text; typing and cleaning happen afterwards in native expressions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.html import parse
from marketlens.session import ship_package

CARD_ATTRIBUTES = (
    "course", "date", "dlitelnost", "pd_price", "popularity", "price", "rassrochka", "rating", "school",
    "school_reviews",
)

_CARD_SCHEMA = (
    "url string, fetched_at timestamp_ntz, is_card boolean, has_breadcrumbs boolean, category string, "
    "partition string, course_title string, "
    + ", ".join(f"{a} string" for a in CARD_ATTRIBUTES)
    + ", discount bigint, course_url string, paid boolean, page string"
)


def _strip(s: str | None) -> str | None:
    return s.strip() if s is not None else None


def _card_rows(url, fetched_at, html, link_marker: str) -> list[dict]:
    doc = parse(html)
    crumbs = list(doc.find_all(cls="breadcrumbs"))
    links = (a for part in crumbs for a in part.find_all("a") if link_marker in (a.attrs.get("href") or ""))
    link = next(links, None)
    category = _strip(link.text()) if link is not None else None
    partition = None
    last = doc.find(cls="breadcrumb_last")
    if last is not None:
        partition = _strip(last.text())
    page = {"url": url, "fetched_at": fetched_at, "is_card": False, "has_breadcrumbs": bool(crumbs),
            "category": category, "partition": partition,
            "page": hashlib.sha1((html or "").encode("utf-8", "replace")).hexdigest()}
    rows = [page]
    for card in doc.find_all(cls="tab-course-item"):
        container = next((a for a in card.ancestors() if a.has_class("tab-course-items-sticky")), None)
        if container is None:
            continue
        title = card.find(cls="m-course-title")
        link = next((a for a in card.find_all("a", cls="tab-link-course")), None)
        box = card.find(cls="price__container--with-discount")
        discount = 0
        if box is not None:
            spans = list(box.find_all("span"))
            if spans:
                digits = re.sub(r"[^0-9]", "", spans[-1].text())
                discount = int(digits) if digits else 0
        row = dict(page)
        row.update(
            is_card=True,
            course_title=_strip(title.text()) if title is not None else None,
            discount=discount,
            course_url=_strip(link.attrs.get("href")) if link is not None else None,
            paid=container.has_class("tab-course-items"),
        )
        for a in CARD_ATTRIBUTES:
            row[a] = (card.attrs.get(f"data-{a}") or "").strip()
        rows.append(row)
    return rows


_PANDAS_TYPES = {"string": "string", "bigint": "Int64", "boolean": "boolean", "timestamp_ntz": "datetime64[ns]"}


def _map_pages(pages: DataFrame, fn, schema: str) -> DataFrame:
    fields = [tuple(c.split()) for c in schema.split(", ")]
    cols = [name for name, _ in fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url, fetched_at, html in zip(pdf["url"], pdf["fetched_at"], pdf["html"]):
                out.extend(fn(url, fetched_at, html))
            frame = pd.DataFrame(out, columns=cols)
            # Explicit nullable types, so all-NULL batches convert to Arrow cleanly.
            yield frame.astype({name: _PANDAS_TYPES[t] for name, t in fields})

    ship_package(pages.sparkSession)
    return pages.select("url", "fetched_at", "html").mapInPandas(run, schema)


def page_cards(pages: DataFrame, link_marker: str = "courses_category") -> DataFrame:
    """One page row (breadcrumbs) plus one row per course card of each catalogue page; ``page`` is a hash of its HTML."""
    return _map_pages(pages, lambda u, t, h: _card_rows(u, t, h, link_marker), _CARD_SCHEMA)


def _links(url, fetched_at, html, css_class: str) -> list[dict]:
    doc = parse(html)
    return [
        {"url": url, "fetched_at": fetched_at, "text": _strip(a.text()), "href": _strip(a.attrs.get("href"))}
        for a in doc.find_all("a", cls=css_class)
    ]


def class_links(pages: DataFrame, css_class: str) -> DataFrame:
    """Text and href of every ``a`` element with ``css_class``."""
    return _map_pages(pages, lambda u, t, h: _links(u, t, h, css_class),
                      "url string, fetched_at timestamp_ntz, text string, href string")


def _product(url, fetched_at, html) -> list[dict]:
    doc = parse(html)
    content = doc.find(id_="content")
    h1 = content.find("h1") if content is not None else None
    price = doc.find(cls="autocalc-product-price")
    stock = doc.find("b", cls="outstock")
    pag = doc.find("ul", cls="pagination")
    last_href = None
    if pag is not None:
        links = list(pag.find_all("a"))
        if links:
            last_href = links[-1].attrs.get("href")
    return [{
        "url": url, "fetched_at": fetched_at, "has_name": h1 is not None,
        "name": _strip(h1.text()) if h1 is not None else None,
        "price_text": price.text() if price is not None else None,
        "in_stock": _strip(stock.text()) if stock is not None else None,
        "has_pagination": pag is not None, "last_page_href": last_href,
    }]


def shop_pages(pages: DataFrame) -> DataFrame:
    """Product name, price text, stock label and pagination of each shop page."""
    return _map_pages(pages, _product, "url string, fetched_at timestamp_ntz, has_name boolean, name string, "
                      "price_text string, in_stock string, has_pagination boolean, last_page_href string")


def _result_count(url, fetched_at, html) -> list[dict]:
    doc = parse(html)
    text = None
    for item in doc.find_all(cls="novafilters-list__item"):
        el = item.find(cls="bloko-text_tertiary")
        if el is not None:
            text = el.text()
            break
    return [{"url": url, "fetched_at": fetched_at, "count_text": text}]


def result_count_texts(pages: DataFrame) -> DataFrame:
    """Text of the first result-count element of each search page (NULL when absent)."""
    return _map_pages(pages, _result_count, "url string, fetched_at timestamp_ntz, count_text string")


def _asset_srcs(url, fetched_at, html) -> list[dict]:
    doc = parse(html)
    return [
        {"url": url, "fetched_at": fetched_at, "src": node.attrs["src"].strip()}
        for node in doc.iter()
        if node.tag in ("img", "script", "source") and "src" in node.attrs
    ]


def asset_sources(pages: DataFrame) -> DataFrame:
    """``src`` values of ``img``, ``script`` and ``source`` tags of each page."""
    return _map_pages(pages, _asset_srcs, "url string, fetched_at timestamp_ntz, src string")


def latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL (ties to the greater html, so the choice is total)."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("html").desc())
    return pages.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
