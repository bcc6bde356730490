from pyspark.sql import functions as F

from marketlens.functions.columns import (
    blank_to_null,
    category_label,
    clean_text,
    decimal_comma,
    digits_to_long,
    encode_code,
    round_half_up_step,
    upper_first,
    url_digits_key,
    url_path_digits,
    whole_number,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_number(spark):
    assert one_col(spark, ["123", " 123.0", "1.5", "x", None, "", "  7 "], whole_number) == [
        123, 123, None, None, None, None, 7]


def test_encode_code(spark):
    assert one_col(spark, ["1", "1.11", "1.110", "12.92", "1.1234", "a.1", None, "1."], encode_code) == [
        1000, 1011, 1110, 12092, 11234, None, None, None]


def test_blank_to_null_keeps_other_values_untrimmed(spark):
    assert one_col(spark, ["", " [] ", " a ", "\t ", "[1]", None], blank_to_null) == [
        None, None, " a ", None, "[1]", None]


def test_small_helpers(spark):
    assert one_col(spark, ["sql", "c++ dev", "", None], upper_first) == ["Sql", "C++ dev", "", None]
    assert one_col(spark, [149.0, 150.0, 250.0, None], lambda c: round_half_up_step(c, 100), "double") == [
        100.0, 200.0, 300.0, None]
    assert one_col(spark, ["12 345 ₽", "по запросу", None], digits_to_long) == [12345, None, None]
    assert one_col(spark, ["1,5", "", "2"], decimal_comma) == [1.5, None, 2.0]
    assert one_col(spark, ["https://x/vacancy/123?from=1", "https://x/v/12a", "https://x/9"], url_path_digits) == [
        123, None, 9]


def test_category_label_pads_without_cutting(spark):
    df = spark.createDataFrame([("1", "IT"), ("123", "Big")], "n string, name string")
    assert [r[0] for r in df.select(category_label("n", "name")).collect()] == ["01-IT", "123-Big"]


def test_keys_from_url_digits(spark):
    urls = ["https://x.test/lesson/12/step/3?unit=4", "https://x.test/about?page=2", "", None]
    assert one_col(spark, urls, url_digits_key) == ["12_3", "", "", None]


def test_clean_text_and_tags(spark):
    texts = ["<p>R&amp;D \u00a0 <b>team</b></p>\n", "a <b\n> c", " ", None]
    assert one_col(spark, texts, lambda c: clean_text(c, tags=True)) == ["R&D team", "a <b > c", "", None]
    assert one_col(spark, texts, clean_text) == ["<p>R&D <b>team</b></p>", "a <b > c", "", None]
