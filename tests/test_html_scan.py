"""The page scanner on small hand-written pages (made up for the tests) and
on the archive pages of the test tables."""

import os
from html.parser import HTMLParser

import duckdb
import pytest

from docharvest.operators.html_scan import PageScanner, links_of, listings_of, scan_links, scan_listings


def _listing(n, tables):
    return f'<span id="L{n}">' + "".join(tables) + "</span>"


def test_first_span_wins_and_skipped_numbers_do_not_appear():
    html = _listing(0, ["<table><tr><td>a</td></tr></table>"]) + _listing(
        2, ["<table><tr><td>b</td></tr></table>"]
    ) + _listing(0, ["<table></table>", "<table></table>"])
    got = scan_listings(html)
    assert [l["listing_no"] for l in got] == [0, 2]
    assert len(got[0]["tables"]) == 1


def test_span_numbers_beyond_32_bits_are_not_listings():
    html = _listing(99999999999, ["<table></table>"]) + _listing(5, ["<table></table>"])
    assert [l["listing_no"] for l in scan_listings(html)] == [5]


def test_nested_span_does_not_end_listing_and_nested_tables_count():
    html = (
        '<span id="L0"><table><tr><td><table><tr><td>x</td></tr></table></td></tr></table>'
        "<span>note</span><table><tr><td>y</td></tr></table></span>"
    )
    (listing,) = scan_listings(html)
    assert len(listing["tables"]) == 3
    # the outer table sees both of its td descendants, in start-tag order
    assert listing["tables"][0]["cells"] == [None, "x"]


def test_comments_and_scripts_hide_tables():
    html = (
        '<script>var s = "<table>";</script><span id="L1"><!-- <table></table> -->'
        "<table><tr><td>a</td></tr></table></span>"
    )
    (listing,) = scan_listings(html)
    assert len(listing["tables"]) == 1


def test_cell_first_child_rules():
    html = (
        '<span id="L0"><table><tr><td> x </td><td>a<br>b</td><td></td><td><b>bold</b></td>'
        "<td>Gas&nbsp;Heat &amp; more</td><td>unclosed<td>next</tr></table></span>"
    )
    (listing,) = scan_listings(html)
    assert listing["tables"][0]["cells"] == [" x ", "a", None, None, "Gas\xa0Heat & more", "unclosed", "next"]


def test_box_divs_and_first_image():
    html = (
        '<span id="L3"><table><tr><td><div id="123"><img src="http://i/1.jpg"></div>'
        '<div id="CountDiv123">1 of 4&nbsp;HD</div></td></tr></table>'
        '<table><tr><td width="55%">\n\tLP:\n\t$1\n</td></tr></table></span>'
    )
    (listing,) = scan_listings(html)
    assert listing["tables"][0]["first_div_id"] == "123"
    assert listing["first_img_src"] == "http://i/1.jpg"
    assert listing["divs"] == [{"id": "123", "text": ""}, {"id": "CountDiv123", "text": "1 of 4\xa0HD"}]
    assert listing["box_text"] == "\n\tLP:\n\t$1\n"


def test_links_in_document_order_with_icon_elements():
    html = (
        '<a href="/a?x=1&amp;y=2">  One\n Two </a><!-- <a href="/old">Old</a> -->'
        '<span class="big icon-print-report" onclick="f()"></span><a class="c">No href</a>'
    )
    links = scan_links(html, "icon-print-report")
    assert [(l["pos"], l["tag"], l["href"], l["text"], l["css_class"]) for l in links] == [
        (0, "a", "/a?x=1&y=2", "One Two", None),
        (None, "span", None, "", "big icon-print-report"),
        (1, "a", None, "No href", "c"),
    ]


# -- the regex tokenizer against the standard library's parser ---------------


class _StdlibFeed(HTMLParser):
    """Feeds a PageScanner from html.parser, as a second, independent tokenizer."""

    def __init__(self, scanner):
        super().__init__(convert_charrefs=True)
        self.scanner = scanner

    def handle_starttag(self, tag, attrs):
        self.scanner.handle_starttag(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        self.scanner.handle_startendtag(tag, dict(attrs))

    def handle_endtag(self, tag):
        self.scanner.handle_endtag(tag)

    def handle_data(self, data):
        self.scanner.handle_data(data)

    def handle_comment(self, data):
        self.scanner.handle_comment(data)


def _stdlib_scan(html, **kw):
    scanner = PageScanner(**kw)
    feed = _StdlibFeed(scanner)
    feed.feed(html)
    feed.close()
    scanner.close()
    return scanner


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokenizer_matches_stdlib_parser_on_archive_pages(data_root, folder):
    path = os.path.join(data_root, folder, "portal_pages.parquet")
    pages = duckdb.execute(f"SELECT html FROM '{path}' WHERE html IS NOT NULL").fetchall()
    assert pages
    for (html,) in pages:
        html = html.replace("\r\n", "\n")
        assert scan_listings(html) == listings_of(_stdlib_scan(html, want_listings=True))
        assert scan_links(html, "icon-print-report") == links_of(
            _stdlib_scan(html, want_listings=False, want_links=True, extra_class="icon-print-report")
        )


def test_tokenizer_edge_cases_match_stdlib():
    html = (
        '<a href=/foo/>x</a><br/><img src="a.jpg"/><p>1 < 2 &amp; 3 &lt; 4</p>'
        "<script>if (a<b) { x = '</td>'; }</script><STYLE>td{}</STYLE>"
        '<span id="L5" class=\'k\'><table><tr><td>&nbsp;</td></tr></table></span>'
        "<!-- open comment"
    )
    for kw in ({"want_listings": True}, {"want_listings": False, "want_links": True, "extra_class": "k"}):
        got = PageScanner(**kw)
        got.feed(html)
        got.close()
        ref = _stdlib_scan(html, **kw)
        assert listings_of(got) == listings_of(ref)
        assert links_of(got) == links_of(ref)


def test_attribute_references_without_semicolon_stay():
    from docharvest.operators.html_scan import parse_attrs

    # A made-up login link whose parameters look like entity names.
    assert parse_attrs('href="x?token=abc&region=5&copy=1&amp;z=&eacute;&#233;"') == {"href": "x?token=abc&region=5&copy=1&z=éé"}
    assert parse_attrs('id="a" ID="b"') == {"id": "a"}
