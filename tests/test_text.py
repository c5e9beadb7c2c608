"""Column expressions for text: repair, normalisation, locations, skill items."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsight.functions.text import (
    HTML_TEXT_REPAIRS, MOJIBAKE_REPAIRS, WHITESPACE_CHARS, absolute_url, collapse_ws, normalize_text,
    normalized, skill_items, split_location, strip_ws,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_repairs_mojibake_and_whitespace(spark):
    # Deliberately corrupted text, made up for the test.
    text = "Itâ€™s  a\u00a0test\t\tok\n\n\n  \nnextÂ \ufb01ne "
    assert one(spark, normalize_text(F.col("v")), text) == "It's a test ok\n\nnext fine"


def test_normalize_keeps_null_and_empty(spark):
    assert one(spark, normalize_text(F.col("v")), None) is None
    assert one(spark, normalize_text(F.col("v")), "") == ""


def test_one_value_is_normalized_like_a_column(spark):
    # Deliberately corrupted text, made up for the test.
    texts = ["".join(f"a{c}{c}b\n{c}\n{c}\n" for c in WHITESPACE_CHARS), " \x1f\ufb01 \t x\u2028\n\n ",
             "".join(bad + " " for bad, _ in MOJIBAKE_REPAIRS), " ", "\n \x1c\n"]
    rows = spark.createDataFrame([(text,) for text in texts], "v string")
    for repairs in (MOJIBAKE_REPAIRS, HTML_TEXT_REPAIRS):
        found = rows.select("v", normalize_text(F.col("v"), repairs).alias("r")).collect()
        assert {r.v: r.r for r in found} == {text: normalized(text, repairs) for text in texts}


def test_broken_en_dash_follows_the_fixed_order(spark):
    # Made-up broken text.
    # The third repair is a prefix of the en-dash key, so it wins.
    assert one(spark, normalize_text(F.col("v")), "a â€“ b") == 'a "“ b'


def test_split_location_right_to_left(spark):
    def parts(value):
        row = one(spark, split_location(F.col("v")), value)
        return (row["city"], row["governorate"], row["country"])

    assert parts("Cairo, Egypt") == (None, "Cairo", "Egypt")
    assert parts("A, B, C, D") == ("B", "C", "D")
    assert parts("Egypt") == (None, None, "Egypt")
    assert parts("Gov,, Country") == ("Gov", None, "Country")
    assert parts(None) == (None, None, None)
    assert parts("\u00a0Giza ,  Egypt\u3000") == (None, "Giza", "Egypt")


def test_skill_items_drop_blanks(spark):
    assert one(spark, skill_items(F.col("v")), "SQL, , Python,") == ["SQL", "Python"]
    assert one(spark, skill_items(F.col("v")), "") == []


def test_absolute_url(spark):
    base = "https://jobs.example.com"
    assert one(spark, absolute_url(F.col("v"), base), "/jobs/view/1") == base + "/jobs/view/1"
    assert one(spark, absolute_url(F.col("v"), base), "http://x/y") == "http://x/y"
    assert one(spark, absolute_url(F.col("v"), base), "javascript:void(0)") is None
    assert one(spark, absolute_url(F.col("v"), base), "") is None


def test_whitespace_helpers(spark):
    assert one(spark, strip_ws(F.col("v")), "\u00a0\t x y \n") == "x y"
    assert one(spark, collapse_ws(F.col("v")), " a \u00a0 b\n\nc ") == "a b c"
