"""Field rules on hand-made report pages, compared with values worked out by
hand from the layout.  The listings, prices and addresses are made up for
the tests."""

import pytest
from pyspark.sql import functions as F

from docharvest.operators import fields, records
from docharvest.operators.pages import LEGACY_REPORT_URL, explode_listings
from docharvest.schemas import PORTAL_PAGES

NB = "\xa0"


def _cells_table(cells):
    return "<table><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"


def _header_table(values):
    return "<table>\n<tr>\n" + "".join(f"\t<td>{v}</td>\n" for v in values) + "</tr>\n</table>"


def make_listing(n, *, tour=False, box=None, count_text="1 of 3", headers_a=None, values_a=None,
                 cells=None, truncate=None, remark="Plain remarks."):
    lid = f"{1000000 + n}"
    tables = ["<table><tr><td>hdr</td></tr></table>"]
    tables.append(
        f'<table><tr><td><div id="{lid}"><img src="https://img/{lid}.thumb.JPG"></div>'
        f'<div id="CountDiv{lid}">{count_text}</div></td></tr></table>'
    )
    if box is None:
        box = (f"\n\tLP:\n\t$449,400\n\tML#:\n\t{lid}\n\tAddr:\n\t1 O'Hara St\n\tTown:\n\tBravinville\n"
               "\tZip:\n\t07973\n\tCounty:\n\tO'BRIEN-SMITH\n\tCounty Locale#:\n\t24\n\tArea#:\n\t61\n"
               "\tDirect:\n\tKama St\n\tOrig LP:\n\t$463,400\n\tDOM:\n\t59\n")
    tables.append(f'<table><tr><td width="55%">{box}</td><td>{remark}</td></tr></table>')
    tables.append("<table><tr><td><table><tr><td>nested</td></tr></table></td></tr></table>")
    tables += [f"<table><tr><td>Section {i}</td></tr></table>" for i in range(5, 15)]
    if tour:
        tables.append('<table><tr><td><a href="#">Virtual Tour</a></td></tr></table>')
    tables.append(_header_table(headers_a or ["Bedrooms", "Full Baths", "Half Baths", "Master Bath", "For Lease", "Tax Condo #"]))
    tables.append(_header_table(values_a or ["3", "2", "1", "Yes", "No", "12"]))
    tables.append(_header_table(["Taxes", "Approx Lot Dim", "Sewer", "Water", "Style", "Sub-Style"]))
    tables.append(_header_table(["$4,500", "50x100", "Public", "Well", "Ranch", f"Mid{NB}Rise"]))
    cells = cells or {}
    for t in range(19, 44):
        if t in (27, 33):
            tables.append("<table><tr><td>filler</td></tr></table>")
            continue
        row = cells.get(t, ["label", f" v{t}a ", "label", f"v{t}b", "label", f"v{t}c"])
        tables.append(_cells_table(row))
    if truncate is not None:
        tables = tables[:truncate]
    return f'<span id="L{n}">' + "".join(tables) + "</span>"


def make_page(spark, listings, url="https://portal/report/1", page_id=1):
    html = "<html><head><title>Customer Report</title></head><body>" + "".join(listings) + "</body></html>"
    return spark.createDataFrame(
        [(page_id, None, "acct", url, None, None, 200, html)], PORTAL_PAGES
    )


def typed(spark, pages):
    listings = fields.with_layout_offset(explode_listings(pages))
    return records.typed_records(listings).orderBy("listing_no").collect()


def test_box_values_and_title_case(spark):
    (r,) = typed(spark, make_page(spark, [make_listing(0)]))
    assert (r.last_price, r.original_lp, r.days_on_mkt) == (449400, 463400, 59)
    assert r.county == "O'Brien-Smith"
    assert r.address == "1 O'Hara St"
    assert r.zipcode == "07973"


def test_orig_lp_before_lp_and_bad_numbers(spark):
    box = "\n\tOrig LP:\n\t$5\n\tLP:\n\t$12.50\n\tML#:\n\t7\n\tDOM:\n\t1,004\n"
    (r,) = typed(spark, make_page(spark, [make_listing(0, box=box)]))
    assert r.original_lp == 5
    assert r.last_price is None and r.days_on_mkt is None
    assert {"last_price", "days_on_mkt", "zipcode"} <= set(r.errors)


def test_virtual_tour_shift_and_exempt_url(spark):
    page = make_page(spark, [make_listing(0, tour=True), make_listing(1, remark="Virtually new; detour")])
    rows = typed(spark, page)
    assert rows[0].bedrooms == "3" and rows[0].errors == []
    # the words may sit inside other words and still shift the tables: the
    # header row is then read as the value row
    assert rows[1].bedrooms == "Taxes"
    exempt = typed(spark, make_page(spark, [make_listing(0, remark="virtual tour")], url=LEGACY_REPORT_URL))
    assert exempt[0].bedrooms == "3"


def test_header_pairs_named_and_positional(spark):
    headers = ["Bedrooms", "Taxes", "Half Baths", "Master Bath", "For Lease", "Tax Condo #"]
    values = ["4", "1", "1", "Yes", "No"]  # six headers, five values
    (r,) = typed(spark, make_page(spark, [make_listing(0, headers_a=headers, values_a=values)]))
    assert r.bedrooms == "4" and r.for_lease == "No\n\n"
    assert r.tax_condo_num == "empty"
    assert r.taxes == "4500" and r.sub_Style == "MidemptyRise"


def test_header_fields_of_a_written_page(spark):
    headers = ["Bedrooms", "Full Baths", "Half Baths", "Master Bath", "For Lease", "Tax Condo #"]
    plain = make_listing(0, headers_a=headers, values_a=["3", "2", f"1{NB}", "Yes, $5", "No", "A-4"])
    cut = make_listing(1, headers_a=headers, values_a=["3", "2"])
    page = make_page(spark, [plain, cut, make_listing(2, truncate=15)])
    names = ["bedrooms", "full_baths", "half_baths", "master_bath", "for_lease", "tax_condo_num", "taxes", "approx_lot_dimensions", "sewer", "water_source", "style", "sub_Style"]
    got = [[r[n] for n in names] for r in typed(spark, page)]
    second = ["4500", "50x100", "Public", "Well", "Ranch", "MidemptyRise"]
    assert got == [
        ["3", "2", "1empty", "Yes, $5", "No", "A-4", *second],
        ["3", "2\n\n", None, None, None, "empty", *second],
        [None, None, None, None, None, "empty", "empty", None, None, None, None, "empty"],
    ]


def test_unclosed_links_and_huge_numbers(spark):
    cells = {19: ["a", '<a href="#">x</a> b', "c", "d", "e", "f"]}
    page = make_page(spark, ['<a name="top">', make_listing(0, cells=cells), f'<span id="L{"9" * 5000}">x</span>', make_listing(1)])
    rows = explode_listings(page).select("listing_no", F.size("tables").alias("n")).collect()
    assert [(r.listing_no, r.n) for r in rows] == [(0, 44), (1, 44)]


def test_many_photos_need_no_large_array(spark):
    facts = spark.createDataFrame(
        [(1, 0, "7", 20_000_001, None), (1, 1, "8", 0, "i"), (1, 2, None, 3, "i"), (1, 3, "9", 1 << 40, "i"), (1, 4, None, None, None)],
        "page_id long, listing_no int, listing_id string, photo_count long, first_img_src string",
    )
    photos = fields.expand_image_urls(facts, "p")
    counts = photos.groupBy("listing_no").agg(F.count("*"), F.max("photo_no"), F.max_by("url", "photo_no")).collect()
    assert sorted(map(tuple, counts)) == [(0, 20_000_001, 20_000_001, "p/7.20000001.JPG?v=1"), (2, 1, 1, "i")]


def test_cell_cleaning_rules(spark):
    cells = {
        19: ["Mthly", NB, "Incl", f"Gas{NB}Heat, $5"],
        20: ["Gnd", " x ", "Elem", "a<br>b"],
        25: ["Assess", "$1,250", "Muni", "2", "Easements", ""],
        28: ["Bldg", " x ", "Unit", "4B", "Model", f" A{NB}B "],
    }
    (r,) = typed(spark, make_page(spark, [make_listing(0, cells=cells)]))
    assert r.monthly_maintenance == NB
    assert r.maintenance_includes == "GasemptyHeat 5"
    assert r.ground_floor == " x " and r.elementary_school == "a"
    assert r.assessments == "1250" and r.easements == "empty"
    assert r.building_complex == "x" and r.model_line == "AemptyB"


def test_photo_urls_count_zero_and_fallback(spark):
    page = make_page(spark, [
        make_listing(0, count_text=f"1 of 2{NB}HD"),
        make_listing(1, count_text="1 of 0"),
        make_listing(2, count_text="no count"),
    ])
    rows = typed(spark, page)
    assert rows[0].image_urls == [
        "https://photos.mlsportal.example/M/Images/1000000.1.JPG?v=1",
        "https://photos.mlsportal.example/M/Images/1000000.2.JPG?v=1",
    ]
    assert rows[1].image_urls == []
    assert rows[2].image_urls == ["https://img/1000002.thumb.JPG"]


def test_corrupt_photo_count_quarantines_the_listing(spark):
    (r,) = typed(spark, make_page(spark, [make_listing(0, count_text="1 of 99999999999")]))
    assert r.image_urls is None and r.errors == ["image_urls"]


def test_truncated_listing_reports_errors(spark):
    (r,) = typed(spark, make_page(spark, [make_listing(0, truncate=30)]))
    assert "possession" in r.errors and "bedrooms" not in r.errors
    assert r.errors == [n for n in records.SNAPSHOT_FIELDS if n in set(r.errors)]


def test_snapshot_rows_remove_quotes_and_keep_order(spark):
    listings = fields.with_layout_offset(explode_listings(make_page(spark, [make_listing(0)])))
    rows = records.snapshot_rows(records.typed_records(listings), F.lit("2024-01-01")).collect()
    (r,) = rows
    assert len(r.fields) == 70
    assert r.fields[records.SNAPSHOT_FIELDS.index("county")] == "OBrien-Smith"
    assert r.fields[records.SNAPSHOT_FIELDS.index("address")] == "1 OHara St"
    assert r.fields[-1].count("||") == 2
    assert r.ml_num == "1000000"


@pytest.mark.parametrize("crlf", [False, True])
def test_crlf_pages_give_the_same_rows(spark, crlf):
    html = make_listing(0)
    if crlf:
        html = html.replace("\n", "\r\n")
    (r,) = typed(spark, make_page(spark, [html]))
    assert r.bedrooms == "3" and r.sub_Style == "MidemptyRise" and r.errors == []


def test_no_upper_limit_on_listings_and_empty_pages(spark):
    from docharvest.operators.pages import count_listings

    big = make_page(spark, [make_listing(n) for n in range(101)])
    assert len(typed(spark, big)) == 101
    assert count_listings(big).first().listing_count == 101
    empty = make_page(spark, [], page_id=2)
    assert count_listings(empty).first().listing_count == 0
    assert typed(spark, empty) == []


def test_empty_inputs_give_empty_results_with_full_schema(spark):
    from docharvest.operators.mail import decode_messages, latest_exports, with_token_link
    from docharvest.schemas import MAIL_MESSAGES

    no_pages = spark.createDataFrame([], PORTAL_PAGES)
    listings = fields.with_layout_offset(explode_listings(no_pages))
    rec = records.typed_records(listings)
    assert rec.count() == 0 and len(rec.columns) == 2 + 70 + 1
    no_mail = spark.createDataFrame([], MAIL_MESSAGES)
    links = with_token_link(latest_exports(decode_messages(no_mail, keep=["mailbox", "msg_id", "exported_at"])), F.lit("x"))
    assert links.count() == 0 and {"token", "link", "date_header"} <= set(links.columns)
