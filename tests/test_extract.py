import datetime as dt

from marketlens.operators import extract as X
from marketlens.plans.catalogue import build_manifest, clean_courses, filter_courses, flag_top_schools, linked_assets, rewrite_links

# Invented pages shaped like the saved catalogue, shop, search and lesson pages.
CATALOGUE = """<html><body><div class="breadcrumbs"><a href="/courses_category/data">Data</a>
  <span class="breadcrumb_last"> SQL </span></div>
<!-- <div class="tab-course-items-sticky"><div class="tab-course-item" data-course="99"></div></div> -->
<script>var t = '<div class="tab-course-items-sticky"><div class="tab-course-item" data-course="98"></div></div>';</script>
<div class="tab-course-items tab-course-items-sticky">
  <div class="tab-course-item" data-course="7" data-date="0" data-dlitelnost="1,5"
       data-price="30000" data-rassrochka="1" data-school="A&amp;B">
    <div class="m-course-title"> SQL for analysts </div>
    <div class="price__container--with-discount"><span>30 000 ₽</span><span>24 000 ₽</span></div>
    <a class="tab-link-course" href="/goto/7">Open</a>
  </div>
</div>
<div class="tab-course-items-sticky"><div class="tab-course-item" data-course="8" data-price="0">
  <div class="m-course-title">Free <b>intro</div></div>
</body></html>"""

SHOP = """<html><body><div id="content"><h1> Закваска &amp; Co </h1>
<span class="autocalc-product-price">1 234 руб.</span><b class="outstock"> Нет в наличии </b></div>
<ul class="pagination"><li><a href="/c?page=2">2</a></li><li><a href="/c?page=4">&gt;|</a></li></ul></body></html>"""

LESSON = """<html><body><IMG SRC=" https://cdn.test/a/pic.png "><script src="HTTP://cdn.test/run.js"></script>
<!-- <img src="https://cdn.test/hidden.png"> --><source src="/local/x.mp4"><img src="https://cdn.test/a/pic.png?x=1">
<p>https://cdn.test/a/pic.png</p></body></html>"""


def pages(spark, *rows):
    t = dt.datetime(2022, 5, 1)
    return spark.createDataFrame([(u, t, h) for u, h in rows], "url string, fetched_at timestamp_ntz, html string")


def test_cards_follow_the_page_structure(spark):
    rows = X.page_cards(pages(spark, ("u", CATALOGUE), ("empty", "<html></html>"))).collect()
    cards = [r for r in rows if r["is_card"]]
    assert [r["course"] for r in cards] == ["7", "8"]
    first = cards[0]
    assert (first["category"], first["partition"], first["course_title"]) == ("Data", "SQL", "SQL for analysts")
    assert first["school"] == "A&B" and first["discount"] == 24000 and first["course_url"] == "/goto/7"
    assert first["paid"] is True and cards[1]["paid"] is False and cards[1]["discount"] == 0
    assert cards[1]["rating"] == "" and cards[1]["course_title"] == "Free intro"
    assert [r["has_breadcrumbs"] for r in rows if not r["is_card"]] == [True, False]


def test_cleaning_worked_example(spark):
    cards = X.page_cards(pages(spark, ("u", CATALOGUE))).filter("is_card")
    clean = {r["course_id"]: r for r in clean_courses(cards).collect()}
    c = clean[7]
    assert c["date_begin"] == dt.date(2021, 9, 1) and c["duration"] == 1.5 and c["price"] == 30000
    assert c["rassrochka"] == 0 and c["discount"] == 24000 and c["course_url"].endswith("/goto/7")
    assert clean[8]["duration"] is None and clean[8]["rating"] == 0.0


def test_filter_and_top_schools(spark):
    rows = [("Data", "s", "t", i, None, None, p, 0, 0.0, sch, 0, 0, None)
            for i, p, sch in [(1, 0, "a"), (2, 1, "a"), (3, 419999, "b"), (4, 420000, "b"), (5, 10, "c")]]
    rows.append(("Детям", "s", "t", 6, None, None, 10, 0, 0.0, "c", 0, 0, None))
    rows.append((None, "s", "t", 7, None, None, 10, 0, 0.0, "b", 0, 0, None))
    schema = ("category string, partition string, course_title string, course_id bigint, date_begin date, "
              "duration double, price bigint, rassrochka bigint, rating double, school string, "
              "school_reviews bigint, discount bigint, course_url string")
    kept = filter_courses(spark.createDataFrame(rows, schema))
    assert sorted(r["course_id"] for r in kept.collect()) == [2, 3, 5, 7]
    flagged = {r["course_id"]: r["top_school"] for r in flag_top_schools(kept, k=1).collect()}
    assert flagged == {2: False, 3: True, 5: False, 7: True}


def test_shop_page(spark):
    r = X.shop_pages(pages(spark, ("p", SHOP))).first()
    assert r["name"] == "Закваска & Co" and r["in_stock"] == "Нет в наличии"
    assert r["price_text"].startswith("1 234") and r["last_page_href"] == "/c?page=4"


def test_result_count_and_assets(spark):
    html = '<div class="novafilters-list__item"><span class="bloko-text_tertiary">287\xa0389</span></div>'
    assert X.result_count_texts(pages(spark, ("s", html))).first()["count_text"] == "287\xa0389"
    srcs = sorted(r["src"] for r in X.asset_sources(pages(spark, ("l", LESSON))).collect())
    assert srcs == ["/local/x.mp4", "HTTP://cdn.test/run.js", "https://cdn.test/a/pic.png",
                    "https://cdn.test/a/pic.png?x=1"]


def test_manifest_and_rewrite(spark):
    assets = spark.createDataFrame([
        ("https://cdn.test/a/pic.png", "image/png", None, 10),
        ("https://cdn.test/b/pic.png", "image/png", None, 20),
        ("https://cdn.test/c/pic.png", "image/png", None, 20),
        ("https://cdn.test/a/pic.png?x=1", "image/png", 'attachment; filename="big%20one.png"', 5),
        ("https://cdn.test/v/clip", "video/mp4", None, None),
        ("https://cdn.test/x/doc", "application/pdf", "attachment; filename*=UTF-8''%D1%84.pdf", 3),
    ], "url string, content_type string, content_disposition string, content_length bigint")
    names = {r["url"]: r["local_name"] for r in build_manifest(assets).collect()}
    assert names["https://cdn.test/a/pic.png"] == "pic.png"
    assert names["https://cdn.test/b/pic.png"].endswith("_pic.png") and names["https://cdn.test/b/pic.png"] != "20_pic.png"
    assert names["https://cdn.test/a/pic.png?x=1"] == "big one.png" and names["https://cdn.test/v/clip"] == "clip.mp4"
    assert names["https://cdn.test/x/doc"] == "ф.pdf"
    assert len(set(names.values())) == len(names)
    out = rewrite_links(pages(spark, ("l", LESSON)), build_manifest(assets)).first()["html"]
    assert 'src="files/big one.png"' in out and "<p>files/pic.png</p>" in out and "HTTP://cdn.test/run.js" in out


def test_only_links_to_assets_are_shuffled(spark):
    urls = [f"https://cdn.test/{'x' * n}.png" for n in range(1, 60)]
    html = "".join(f'<img src="{u}?v=1">' for u in urls[::2]) + "".join(f'<img src="https://cdn.test/{"y" * n}.png">' for n in range(1, 60))
    found = linked_assets(pages(spark, ("p", html), ("none", "<p>http</p>")), spark.createDataFrame([(u,) for u in urls], "asset string")).collect()
    assert {r.asset for r in found if r.asset in urls} == set(urls[::2])
    assert len(found) < 40  # 30 links, where cuts at all lengths would be thousands
