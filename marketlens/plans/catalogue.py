"""Catalogue, shop, search and lesson page jobs: saved HTML pages in, clean tables out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import presets
from marketlens.functions.columns import decimal_comma, digits_to_long, strip_ws, url_slug, whole_number
from marketlens.operators import extract as X
from marketlens.sources.store import fresh_path, materialize, stage_dir
from marketlens.sources.tables import read_table
from marketlens.sources.writers import write_delimited


def site_pages(spark: SparkSession, root: str, site: str, latest: bool = True) -> DataFrame:
    """Saved pages of one site, the latest fetch of each URL unless ``latest`` is false."""
    pages = read_table(spark, root, "web_pages").filter(F.col("site") == site)
    return X.latest_fetch(pages) if latest else pages


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Page rows and card rows of the latest catalogue pages (stored stage: pages are parsed once)."""
    return materialize(spark, stage_dir(spark, root, "cards", ["web_pages"]),
                       lambda: X.page_cards(site_pages(spark, root, "catalogue")))


CARD_COLUMNS = ["url", "category", "partition", "course_title", *X.CARD_ATTRIBUTES, "discount", "course_url"]


def course_card_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every course card of the latest fetch of each catalogue section page, as raw text."""
    return card_rows(spark, root).filter("is_card").select(*CARD_COLUMNS)


def course_card_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total and paid course cards per catalogue page."""
    rows = card_rows(spark, root)
    per = rows.groupBy("url").agg(
        F.count_if("is_card").alias("cards"),
        F.count_if(F.col("is_card") & F.col("paid")).alias("paid"),
        F.bool_or(F.col("has_breadcrumbs")).alias("_crumbs"),
    )
    return per.filter((F.col("cards") > 0) | F.col("_crumbs")).select("url", "cards", "paid")


def section_links(spark: SparkSession, root: str, css_class: str = "sub-menu-link",
                  href_contains: str = "/courses/") -> DataFrame:
    """Distinct section names and URLs linked from the catalogue pages."""
    links = X.class_links(site_pages(spark, root, "catalogue", latest=False), css_class)
    return links.filter(F.col("href").contains(href_contains)).select(
        F.col("text").alias("partition_name"), F.col("href").alias("partition_url")
    ).distinct()


def clean_courses(cards: DataFrame, host: str = presets.CATALOGUE_HOST,
                  min_date: str = presets.MIN_COURSE_DATE) -> DataFrame:
    """Type and clean course cards: numbers, start dates, decimal-comma durations and full URLs."""

    def zero_if_blank(c: str):
        return F.when(F.col(c).isNull() | (strip_ws(F.col(c)) == ""), F.lit("0")).otherwise(F.col(c))

    def truncated(c: str):
        return zero_if_blank(c).try_cast("double").cast("bigint")

    seconds = zero_if_blank("date").try_cast("double")
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    rassrochka = truncated("rassrochka")
    return cards.select(
        "category",
        "partition",
        "course_title",
        whole_number("course").alias("course_id"),
        F.greatest(day, F.lit(min_date).cast("date")).alias("date_begin"),
        decimal_comma("dlitelnost").alias("duration"),
        truncated("price").alias("price"),
        F.when(rassrochka == 1, F.lit(0).cast("bigint")).otherwise(rassrochka).alias("rassrochka"),
        zero_if_blank("rating").try_cast("double").alias("rating"),
        "school",
        truncated("school_reviews").alias("school_reviews"),
        F.coalesce(F.col("discount"), F.lit(0).cast("bigint")).alias("discount"),
        F.when(F.col("course_url").isNotNull(), F.concat(F.lit(host), F.col("course_url"))).alias("course_url"),
    )


def filter_courses(courses: DataFrame, excluded=presets.EXCLUDED_COURSE_CATEGORIES,
                   max_price: int = presets.MAX_COURSE_PRICE) -> DataFrame:
    """Drop excluded categories (NULL kept) and keep ``0 < price < max_price``."""
    keep_cat = F.col("category").isNull() | ~F.col("category").isin(list(excluded))
    return courses.filter(keep_cat & (F.col("price") > 0) & (F.col("price") < max_price))


def flag_top_schools(courses: DataFrame, k: int = presets.TOP_SCHOOLS) -> DataFrame:
    """Mark rows of the ``k`` schools with the most distinct courses.

    Each course counts once, for the school on its first row in (category,
    partition) order; ranking ties go to the smaller school name.
    """
    first = Window.partitionBy("course_id").orderBy(
        F.col("category").asc_nulls_last(), F.col("partition").asc_nulls_last(), F.col("school").asc_nulls_last()
    )
    owners = courses.withColumn("_r", F.row_number().over(first)).filter("_r = 1")
    counts = owners.groupBy("school").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("school").isNotNull())
    top = counts.orderBy(F.col("_n").desc(), F.col("school").asc()).limit(k).select("school", F.lit(True).alias("_top"))
    out = courses.join(F.broadcast(top), "school", "left")
    return out.withColumn("top_school", F.coalesce(F.col("_top"), F.lit(False))).drop("_top")


COURSE_COLUMNS = ["category", "partition", "course_title", "course_id", "date_begin", "duration", "price",
                  "rassrochka", "rating", "school", "school_reviews", "discount", "course_url"]


def cleaned_courses(spark: SparkSession, root: str) -> DataFrame:
    """Typed and cleaned course cards."""
    return clean_courses(course_card_extraction(spark, root))


def filtered_courses(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned courses without excluded categories and with plausible prices."""
    return filter_courses(cleaned_courses(spark, root))


def flagged_courses(spark: SparkSession, root: str) -> DataFrame:
    """The clean, filtered course table with top schools marked (stored stage).

    Stored because matching reads it from several branches and each fresh
    read would parse every page again.
    """
    return materialize(
        spark, stage_dir(spark, root, "courses", ["web_pages"]),
        lambda: flag_top_schools(filtered_courses(spark, root)).select(*COURSE_COLUMNS, "top_school"),
    )


def course_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Typed and cleaned course cards."""
    return cleaned_courses(spark, root)


def course_filter(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned courses without excluded categories, free courses and absurd prices."""
    return filtered_courses(spark, root).select("category", "partition", "course_id", "price", "school")


def top_school_flags(spark: SparkSession, root: str) -> DataFrame:
    """Filtered courses with the top-school flag."""
    return flagged_courses(spark, root).select("course_id", "partition", "school", "top_school")


def course_catalogue_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue job: section pages in, the clean course table out.

    Writes the course table and the distinct (course_id, course_url) file.
    """
    courses = flagged_courses(spark, root)
    base = fresh_path(spark, root, "exports/courses")
    courses.write.parquet(f"{base}/table")
    stored = spark.read.parquet(f"{base}/table")
    write_delimited(stored.select("course_id", "course_url").distinct(), f"{base}/course_urls")
    return stored


def product_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Name, price and stock label of each shop product page."""
    shop = X.shop_pages(site_pages(spark, root, "shop")).filter("has_name")
    before = F.substring_index(F.col("price_text"), "руб", 1)
    price = F.regexp_replace(before, r"(?U)\s", "").try_cast("bigint")
    return shop.select("url", "name", price.alias("price"), "in_stock")


def product_pagination(spark: SparkSession, root: str) -> DataFrame:
    """URLs of the further pages of each shop listing page."""
    shop = X.shop_pages(site_pages(spark, root, "shop")).filter("has_pagination")
    n = F.substring_index(F.col("last_page_href"), "=", -1).try_cast("int")
    pages = shop.select("url", n.alias("_n")).filter(F.col("_n") >= 2)
    pages = pages.select("url", F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("page"))
    return pages.select(
        F.col("url").alias("listing_url"), "page",
        F.concat(F.substring_index("url", "?", 1), F.lit("?page="), F.col("page").cast("string")).alias("page_url"),
    )


def resume_result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of found resumes on each saved search page (0 when absent)."""
    texts = X.result_count_texts(site_pages(spark, root, "search", latest=False))
    return texts.select("url", "fetched_at", F.coalesce(digits_to_long("count_text"), F.lit(0).cast("bigint")).alias("found"))


def lesson_asset_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absolute asset links of lesson pages."""
    srcs = X.asset_sources(site_pages(spark, root, "lessons", latest=False))
    return srcs.filter(F.lower(F.col("src")).startswith("http")).select(
        "url", F.col("src").alias("asset_url")).distinct()


_UNSAFE = r'[\\/:*?"<>|]'


def build_manifest(assets: DataFrame) -> DataFrame:
    """A unique local file name for every asset URL.

    The smallest URL of a name keeps it; others get their size as a prefix,
    or a URL hash where that still clashes or the size is unknown.
    Everything is an aggregate with a map-side phase plus joins on the
    result, so a name shared by a large share of all assets never lands in a
    single task.
    """
    cd = F.col("content_disposition")
    from_cd = F.regexp_extract(cd, r"""filename\*?=\s*"?([^";]+)"?""", 1)
    # The extended form carries a charset and language before the name: UTF-8''name.
    from_cd = F.regexp_replace(from_cd, r"\A[A-Za-z0-9_-]+'[^']*'", "")
    name = F.when(cd.isNotNull() & (from_cd != ""), from_cd).otherwise(url_slug(F.substring_index("url", "#", 1)))
    subtype = F.trim(F.substring_index(F.substring_index(F.col("content_type"), ";", 1), "/", -1))
    name = F.when(~name.contains(".") & (subtype != ""), F.concat(name, F.lit("."), subtype)).otherwise(name)
    decoded = F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
    named = assets.withColumn("_name", F.regexp_replace(decoded, _UNSAFE, "_"))
    owners = named.groupBy("_name").agg(F.min("url").alias("_owner"))
    named = named.join(owners, "_name").withColumn("_keeps", F.col("url") == F.col("_owner"))
    cand = named.withColumn(
        "_cand", F.when(~F.col("_keeps"), F.concat(F.col("content_length").cast("string"), F.lit("_"), "_name"))
    )
    dup = cand.filter(F.col("_cand").isNotNull()).groupBy(F.col("_cand").alias("_key")).agg(F.count(F.lit(1)).alias("_dup"))
    kept = owners.select(F.col("_name").alias("_key"), F.lit(True).alias("_hit"))
    # No name holds a slash: rows without a candidate match nothing, and their keys spread over all tasks.
    cand = cand.withColumn("_key", F.coalesce("_cand", F.concat(F.lit("/"), "url")))
    cand = cand.join(dup, "_key", "left").join(kept, "_key", "left")
    clash = F.col("_cand").isNull() | (F.col("_dup") > 1) | F.col("_hit").isNotNull()
    hashed = F.concat(F.substring(F.md5(F.col("url")), 1, 8), F.lit("_"), F.col("_name"))
    local = F.when(F.col("_keeps"), F.col("_name")).when(clash, hashed).otherwise(F.col("_cand"))
    return cand.select("url", local.alias("local_name"))


def asset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Unique local file names for downloaded lesson assets."""
    return build_manifest(read_table(spark, root, "asset_headers"))


_HOST = r"(?i)\Ahttps?://(?:[a-z0-9.:-]+(?=[^a-z0-9.:-]))?"


#: Bits of the table that tells which texts are no manifest URL: half a megabyte, however many URLs there are.
URL_BITS = 1 << 22


def _url_place(url: str) -> Column:
    return F.xxhash64(url).bitwiseAND(F.lit(URL_BITS - 1))


def url_bits(urls: DataFrame) -> DataFrame:
    """One row whose column ``_bits`` has the bit of each URL in column ``asset`` set, 64 to a number."""
    places = urls.select(_url_place("asset").alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("i")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("word"))
    every = urls.sparkSession.range(URL_BITS // 64).withColumnRenamed("id", "i").join(words, "i", "left")
    return every.agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w")).select(F.col("w.word").alias("_bits"))


def linked_assets(pages: DataFrame, assets: DataFrame) -> DataFrame:
    """(url, fetched_at, asset) for each URL of ``assets`` that may occur in a page; all that do are found.

    A URL occurs in a page exactly when the text after some ``http`` of the page
    begins with it, whatever characters it holds.  That text is cut at the
    lengths that URLs of its host have.  A bit table sorts out cuts that are no
    URL in the task that makes them, so they are never shuffled; a table filled
    by many millions of URLs lets more of them through.
    """
    longest = assets.agg(F.max(F.length("asset")).cast("string").alias("n")).select("n").scalar()
    # A URL that ends with its host is filed under its scheme, since any letter may follow it in a page.
    lengths = assets.groupBy(F.regexp_extract("asset", _HOST, 0).alias("_host")).agg(F.collect_set(F.length("asset")).alias("_lengths"))
    runs = pages.select(
        "url", "fetched_at",
        F.explode(F.regexp_extract_all("html", F.concat(F.lit("(?is)(?=(https?://.{0,"), longest, F.lit("}))")), 1)).alias("run"),
    )
    hosts = F.array_distinct(F.array(F.regexp_extract("run", _HOST, 0), F.regexp_extract("run", "(?i)\\Ahttps?://", 0)))
    runs = runs.withColumn("_host", F.explode(hosts)).join(lengths, "_host")

    cuts = runs.select("url", "fetched_at", F.explode(
        F.transform(F.filter("_lengths", lambda n: n <= F.length("run")), lambda n: F.substring("run", 1, n))).alias("asset"))
    place = _url_place("asset")
    word = F.get("_bits", F.shiftright(place, 6).cast("int"))
    known = F.getbit(word, place.bitwiseAND(F.lit(63)).cast("int")) == 1
    return cuts.join(F.broadcast(url_bits(assets)), known).select(*cuts.columns).distinct()


def rewrite_links(pages: DataFrame, manifest: DataFrame, prefix: str = "files/") -> DataFrame:
    """Replace every manifest URL in each page with its local path, longer URLs first.

    Links meet the manifest by an equality join, so no host or page ever pairs
    all its links with all its assets.
    """
    m = manifest.select(F.col("url").alias("asset"), "local_name")
    cuts = linked_assets(pages, m.select("asset"))
    hits = cuts.join(m, "asset")
    per_page = hits.groupBy("url", "fetched_at").agg(
        F.sort_array(F.collect_set(F.struct(F.length("asset").alias("len"), "asset", "local_name")), asc=False)
        .alias("subs")
    )
    joined = pages.join(per_page, ["url", "fetched_at"], "left")
    html = F.aggregate(
        F.coalesce(F.col("subs"), F.array().cast(per_page.schema["subs"].dataType)),
        F.col("html"),
        lambda acc, s: F.replace(acc, s["asset"], F.concat(F.lit(prefix), s["local_name"])),
    )
    return joined.select("url", "fetched_at", html.alias("html"))


def lesson_link_rewrite(spark: SparkSession, root: str, prefix: str = "files/") -> DataFrame:
    """Lesson pages with asset links pointing at the local copies."""
    pages = site_pages(spark, root, "lessons", latest=False).select("url", "fetched_at", "html")
    return rewrite_links(pages, asset_manifest(spark, root), prefix)
