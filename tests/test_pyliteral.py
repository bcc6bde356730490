from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.pyliteral import decode_literal


def decode(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(decode_literal(F.col("v"), dtype)).collect()]


def test_keywords_inside_values_stay_as_written(spark):
    out = decode(spark, ["{'name': 'None of True', 'id': None}"], schemas.REF)
    assert out[0]["name"] == "None of True" and out[0]["id"] is None


def test_escapes_quotes_and_booleans(spark):
    cells = ["{'from': 5, 'to': None, 'currency': 'a\\xa0b\\'c\"d', 'gross': False}",
             '{"from": 1, "currency": "\\u0416", "gross": True}']
    out = decode(spark, cells, schemas.NESTED["salary"])
    assert out[0]["from"] == 5 and out[0]["to"] is None and out[0]["gross"] is False
    assert out[0]["currency"] == "a b'c\"d"
    assert out[1]["currency"] == "Ж" and out[1]["gross"] is True


def test_bad_cells_are_null_and_shapes_must_match(spark):
    # Made-up broken cells for the test.
    cells = ["nope", "{'name': 'x'", "[{'name': 'x'}]", "", None, "{'a': }"]
    assert decode(spark, cells, schemas.REF) == [None] * 6
    lists = decode(spark, ["[{'name': 'SQL'}, {'name': None}]", "{'name': 'x'}", "[]", " [] "],
                   schemas.NESTED["key_skills"])
    assert [x["name"] for x in lists[0]] == ["SQL", None]
    assert lists[1] is None and lists[2] == [] and lists[3] == []


def test_long_cyrillic_text(spark):
    text = "Ж" * 100000
    out = decode(spark, [f"{{'name': '{text}'}}"], schemas.NAME_ONLY)
    assert out[0]["name"] == text


def test_repr_round_trip_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("id", StringType()), StructField("name", StringType())])
    # Made-up values: arbitrary text, including quotes, backslashes and keyword-like words.
    texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40) | st.sampled_from(
        ["None of True", "it's", 'say "hi"', "a\\b", "False", "\xa0x\n", "Ж'\"", "{'x': None}"])

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.tuples(texts, st.one_of(st.none(), texts)), min_size=1, max_size=20))
    def check(values):
        cells = [(repr({"id": a, "name": b, "extra": [1, None, True]}),) for a, b in values]
        got = spark.createDataFrame(cells, "v string").select(decode_literal(F.col("v"), schema).alias("d")).collect()
        assert [(r["d"]["id"], r["d"]["name"]) for r in got] == values

    check()
