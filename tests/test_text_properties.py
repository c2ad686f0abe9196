"""Property checks of the text expressions against Python's own definitions."""

from __future__ import annotations

import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st

from wikilake.functions.text import canonical_category, percent_encode, python_list_repr

# Printable text (as Python defines it) with quotes, backslashes, bars, spaces and the
# escaped controls tab, line feed and carriage return.
PRINTABLE = st.characters(codec="utf-8").filter(str.isprintable)
TEXT = st.text(alphabet=PRINTABLE | st.sampled_from("'\"\\| _\t\n\r"), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(TEXT, max_size=4), min_size=1, max_size=8))
def test_python_list_repr_matches_str(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "xs array<string>")
    got = [r[0] for r in df.select(python_list_repr("xs")).collect()]
    assert got == [str(x) for x in lists]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_percent_encode_matches_quote(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(percent_encode("t").alias("a"), percent_encode("t", space_as_plus=True).alias("b")).collect()
    assert [r["a"] for r in rows] == [urllib.parse.quote(t, safe="") for t in texts]
    assert [r["b"] for r in rows] == [urllib.parse.quote_plus(t, safe="") for t in texts]


def test_canonical_category_cases(spark):
    cases = {
        " Category:Foo bar ": "Category:Foo bar",
        "category:jalipi_festivals": "Category:Jalipi festivals",
        "CATEGORY:x": "Category:X",
        "Category:Already": "Category:Already",
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r[0]: r[1] for r in df.select("c", canonical_category("c")).collect()}
    assert got == cases
