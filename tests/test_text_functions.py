"""Spark text expressions agree with the Python string methods they mirror."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docharvest.functions.text import parse_python_int, py_strip, title_case

ALPHABET = st.sampled_from(list("aZ O'-\t\n\xa0é3x ,$"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_strip_matches_python(spark, values):
    assert _apply(spark, values, py_strip) == [v.strip() for v in values]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_title_case_matches_python(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]


def test_title_case_examples(spark):
    got = _apply(spark, ["O'BRIEN-SMITH", "east-lake", "NORTH VALE", None], title_case)
    assert got == ["O'Brien-Smith", "East-Lake", "North Vale", None]


def test_python_int(spark):
    values = ["12", " 7 ", "+3", "-4", "12.50", "1,004", "", "x1", "\xa012"]
    expected = []
    for v in values:
        try:
            expected.append(int(v))
        except ValueError:
            expected.append(None)
    assert _apply(spark, values, parse_python_int) == expected


def test_digit_check_is_a_full_match(spark):
    from docharvest.functions.text import digits_to_long

    values = ["123", "123\n", " 123", "12A", "", "0042"]
    assert _apply(spark, values, digits_to_long) == [123, None, None, None, None, 42]


def test_html_title_rules(spark):
    from docharvest.functions.html import has_title_element, html_title, listing_span_ids

    # made-up page heads
    pages = [
        "<html><head><title>\n   Dashboard | Agent Hub  \n</title></head>",
        "<!-- <title>Old</title> --><title>Customer Report</title>",
        "<TITLE lang='en'>Customer  Reports</TITLE>",
        "<title>Tom &amp; Jerry</title>",
        "<html><body>no title here</body></html>",
        None,
        "<!-- <title>hidden</title> --><p>only a comment</p>",
        "<script>var t = '</title>';</script><title>After Script</title>",
        "<script>var t = '<title>x</title>';</script><p>no real title</p>",
    ]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    got = [(r[0], r[1]) for r in df.select(html_title("html"), has_title_element("html")).collect()]
    assert got == [
        ("Dashboard | Agent Hub", True),
        ("Customer Report", True),
        ("Customer Reports", True),
        ("Tom & Jerry", True),
        (None, False),
        (None, False),
        (None, False),
        ("After Script", True),
        (None, False),
    ]
    spans = spark.createDataFrame(
        [("<span id='L0'></span><!-- <span id=\"L1\"> --><script>s='<span id=L2>'</script>"
          "<span class='x' id=\"L3\"><SPAN ID=L4></span><span id='L0'><span id='l5'><span id='L6x'>",)],
        "html string",
    )
    assert sorted(spans.select(listing_span_ids("html")).first()[0]) == ["L0", "L3", "L4"]
