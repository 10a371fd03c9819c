"""Column functions: rendering, trimming and cleaning recipes, on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vellum.functions import text as tx
from vellum.functions.clean import Recipe
from vellum.functions.render import render_typed, uri_form


def run(spark, values, expr_fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_escape_then_strip_leaves_nothing_to_strip(spark):
    assert run(spark, ["<b>a</b>"], lambda c: Recipe(escape=True, strip_tags=True).apply(c)) == [
        "&lt;b&gt;a&lt;/b&gt;"]
    assert run(spark, ["<b>a</b>"], lambda c: Recipe(strip_tags=True).apply(c)) == ["a"]


def test_strip_tags_removes_comments_and_unclosed_tags(spark):
    got = run(spark, ["x<!-- c -->y", "a<br/>b", "keep <unclosed rest", "<!-- open"], tx.strip_tags)
    assert got == ["xy", "ab", "keep ", ""]


def test_escape_order_and_apostrophe(spark):
    assert run(spark, ["a&<>\"'"], tx.escape_html) == ["a&amp;&lt;&gt;&quot;&#039;"]


def test_case_mapping_is_full_unicode(spark):
    assert run(spark, ["éCOLE"], lambda c: Recipe(lower=True, ucfirst=True).apply(c)) == ["École"]
    assert run(spark, ["straße"], lambda c: Recipe(upper=True).apply(c)) == ["STRASSE"]
    assert run(spark, ["hello world"], lambda c: Recipe(ucfirst=True).apply(c)) == ["Hello world"]


def test_diacritics_removed_and_forms_agree(spark):
    got = run(spark, ["Éléphant ø", "й", "\u00c9te", "E\u0301te"], lambda c: Recipe(remove_diacritics=True).apply(c))
    assert got == ["Elephant ø", "и", "Ete", "Ete"]


def test_charset_runs(spark):
    assert run(spark, ["a, b-9!"], lambda c: Recipe(alphanumeric=True).apply(c)) == ["a b-9 "]
    assert run(spark, ["a 12 b"], lambda c: Recipe(alphabetic=True).apply(c)) == ["a  b"]


def test_length_and_affixes(spark):
    r = Recipe(max_length=3, append="…")
    assert run(spark, ["abcdef", "", None], r.apply) == ["abc…", "", None]
    # A value emptied by an earlier step still gets its affixes.
    assert run(spark, ["123"], Recipe(alphabetic=True, prepend="x").apply) == ["x"]


def test_numbers(spark):
    values = ["1884-1890", "70-80", "circa 1900", "Between 1890 and 1905", "1e3", "ca. 200", " -12.7", "0"]
    assert run(spark, values, Recipe(integer=True).apply) == ["1884", "70", "0", "0", "1000", "0", "-12", "0"]
    assert run(spark, values, Recipe(year=True).apply) == ["1884", "70", None, None, "1000", None, "-12", None]
    assert run(spark, ["circa 1900"], Recipe(year=True, prepend="y:").apply) == ["y:"]


def test_steps_run_in_fixed_order_whatever_the_option_order(spark):
    a = Recipe.from_options({"append": "!", "upper": True, "lower": True, "max_length": 2})
    assert run(spark, ["abcd"], a.apply) == ["AB!"]
    assert Recipe.from_options(["upper", "unknown_option"]) == Recipe(upper=True)


def test_null_and_empty_skip_every_step(spark):
    r = Recipe(prepend="<", append=">", upper=True)
    assert run(spark, [None, ""], r.apply) == [None, ""]


def test_trim_removes_tabs_newlines_nul_and_vertical_tab(spark):
    assert run(spark, ["\t\n a \r\x00\x0b"], tx.php_trim) == ["a"]


def test_render_typed(spark):
    rows = [("xsd:boolean", "false", None, None), ("xsd:boolean", "0", None, None), ("boolean", None, None, None),
            ("xsd:integer", "1e3", None, None), ("integer", "ca. 200", None, None),
            ("uri", " label\t", "http://x", None), ("resource:item", None, None, 5), ("resource:item", None, None, None),
            ("valuesuggest:geonames:geonames", None, "http://g/1", None), ("numeric:timestamp", "2020", None, None)]
    df = spark.createDataFrame(rows, "d string, t string, u string, l bigint")
    got = [r[0] for r in df.select(render_typed(F.col("d"), F.col("t"), F.col("u"), F.col("l"))).collect()]
    assert got == ["true", "false", "false", "1000", "0", "http://x label", "5", "", "http://g/1", "2020"]


@pytest.mark.parametrize("form,expected", [
    ("uri", "http://x?a=1&b"), ("label", "L"), ("label_uri", "L"), ("uri_label", "http://x?a=1&b L"),
    ("html", '<a href="http://x?a=1&amp;b">L</a>'),
])
def test_uri_forms(spark, form, expected):
    df = spark.createDataFrame([("http://x?a=1&b", " L ")], "u string, t string")
    assert df.select(uri_form(form, F.col("u"), F.col("t"))).first()[0] == expected


def test_uri_forms_without_label(spark):
    df = spark.createDataFrame([("http://x", None)], "u string, t string")
    got = df.select(uri_form("label_uri", F.col("u"), F.col("t")), uri_form("uri_label", F.col("u"), F.col("t"))).first()
    assert tuple(got) == ("http://x", "http://x")
