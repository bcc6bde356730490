import itertools
import random

from pyspark.sql import functions as F

from marketlens.functions.snowball import stem
from marketlens.functions.text import drop_stop_tokens, stop_words, tokenize
from marketlens.operators import matching as M
from marketlens.plans.matching import rate_gaps


def test_tokenize_worked_example(spark):
    df = spark.createDataFrame([("SQL, sql / C++ и C#",), (None,), ("1C: Бухгалтерия",)], "t string")
    out = [r[0] for r in df.select(tokenize("t")).collect()]
    assert out == [["c#", "cплюс", "sql"], None, ["1с", "бухгалтерия"]]


def test_stop_tokens(spark):
    df = spark.createDataFrame([(["и", "nan", "sql", "1c", "в"],)], "t array<string>")
    assert df.select(drop_stop_tokens("t", stop_words())).first()[0] == ["sql", "1c"]
    assert df.select(drop_stop_tokens("t", stop_words(), True)).first()[0] == ["sql"]
    assert len(stop_words()) == 152


def test_stemmer_known_forms():
    cases = {"аналитики": "аналитик", "данных": "дан", "программирование": "программирован",
             "учиться": "уч", "быстрейший": "быстр", "python": "python", "делавши": "дела"}
    assert {w: stem(w) for w in cases} == cases


def test_similarity_worked_examples():
    assert M.token_set_score("sql", "sql basics") == 100
    assert M.token_set_score("sql basics", "sql") == 50
    assert M.token_set_score("abcd", "abce") == 75
    assert M.token_set_score("", "x") == 0


def test_lcs_matches_dynamic_programming():
    def dp(a, b):
        m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            m[i + 1][j + 1] = m[i][j] + 1 if a[i] == b[j] else max(m[i][j + 1], m[i + 1][j])
        return m[-1][-1]

    rnd = random.Random(3)
    for _ in range(500):
        a = "".join(rnd.choice("abж ") for _ in range(rnd.randint(0, 10)))
        b = "".join(rnd.choice("abж ") for _ in range(rnd.randint(0, 10)))
        assert M.lcs_length(a, b) == dp(a, b)


def test_pruned_join_equals_brute_force(spark):
    patterns = ["sql", "sql basics", "python", "data analyst", "Аналитик данных", "abcd", "C++"]
    texts = ["SQL для анализа", "sql", "Python-разработчик", "Аналитик данных с нуля", "abce", "analyst", "",
             "C++ с нуля", "data analysts"]
    left = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    right = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {(r[0], r[1]): r[2] for r in M.similarity_join(left, right, "pattern", "text", 70).collect()}
    want = {(p, t): M.token_set_score(p, t) for p in patterns for t in texts if M.token_set_score(p, t) >= 70}
    assert got == want
    native = {(r[0], r[1]): r[2] for r in M.score_pairs(left.crossJoin(right), "pattern", "text").collect()}
    assert native == {(p, t): M.token_set_score(p, t) for p in patterns for t in texts}


def test_most_pairs_are_never_formed(spark):
    """Made-up titles: the index keeps every similar pair and few others."""
    rnd = random.Random(6)
    words = ["".join(rnd.choice("абвгдеклмнорст") for _ in range(rnd.randint(1, 9))) for _ in range(300)]
    titles = sorted({" ".join(rnd.sample(words, rnd.randint(1, 6))) for _ in range(600)})
    swap = lambda t: t[: len(t) // 2] + "я" + t[len(t) // 2 + 1 :]
    terms = sorted({swap(t) if i % 2 else t for i, t in enumerate(rnd.sample(titles, 40))} | {"а", "б в", "sql"})
    left = spark.createDataFrame([(t,) for t in terms], "pattern string")
    right = spark.createDataFrame([(t,) for t in titles], "text string")
    want = {(p, t): M.token_set_score(p, t) for p in terms for t in titles if M.token_set_score(p, t) >= 90}
    assert {(r[0], r[1]): r[2] for r in M.similarity_join(left, right, "pattern", "text", 90).collect()} == want
    assert M.similar_candidates(left, right, "pattern", "text", 90).count() < len(terms) * len(titles) / 50


def test_gap_rating_worked_example(spark):
    rows = [("vacancy", 1, "a", 60, c) for c in [1]] + [("vacancy", 2, "b", 30, c) for c in [1, 2, 3]] + [
        ("vacancy", 3, "c", 10, None)]
    m = spark.createDataFrame(rows, "name_type string, position int, name string, counts bigint, course_id bigint")
    out = {r["position"]: r for r in rate_gaps(m).collect()}
    assert [out[p]["rating"] for p in (1, 2, 3)] == [24.0, 2.0, 0.0]
    assert out[1]["share_courses"] == 25.0 and out[3]["total_courses"] == 4


def test_gap_rating_zero_over_zero_is_null(spark):
    m = spark.createDataFrame([("key_skill", 1, "a", 0, None)],
                              "name_type string, position int, name string, counts bigint, course_id bigint")
    assert rate_gaps(m).first()["rating"] is None


def test_normalize_tokens_keeps_first_forms(spark):
    texts = spark.createDataFrame([("t", ["аналитика", "аналитики", "и", "sql"]), ("e", [])],
                                  "text string, tokens array<string>")
    vocab = M.stem_vocabulary(texts, "tokens")
    out = {r[0]: r[1] for r in M.normalize_tokens(texts, "text", "tokens", vocab, stop_words(), "stem").collect()}
    assert out == {"t": "аналитик sql", "e": ""}
    assert F is not None


def test_pruning_never_drops_a_pair_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up texts over the alphabets the catalogue and titles use.
    alphabet = "abcsqlабвгдежз 0123+#.-()/,"
    texts = st.text(alphabet=alphabet, max_size=25)

    @settings(max_examples=15, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=6, unique=True), st.lists(texts, min_size=1, max_size=12, unique=True))
    def check(patterns, targets):
        left = spark.createDataFrame([(p,) for p in patterns], "pattern string")
        right = spark.createDataFrame([(t,) for t in targets], "text string")
        got = {(r[0], r[1]): r[2] for r in M.similarity_join(left, right, "pattern", "text", 60).collect()}
        want = {(p, t): M.token_set_score(p, t) for p in patterns for t in targets if M.token_set_score(p, t) >= 60}
        assert got == want

    check()
