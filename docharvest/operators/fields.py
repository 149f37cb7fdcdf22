"""Field extraction over exploded listings, driven by a declarative layout.

Input rows come from ``pages.explode_listings`` (plus the page ``url``).
Every field is a native column expression addressed by table ordinal, cell
ordinal or label, so one ``select`` reads all 70 fields of a listing with no
further Python and no shuffle.

Table ordinals ``T`` in the spec are the positions of the standard layout;
``layout_offset`` (0 or 1) is added to every ordinal from 15 upwards because
a "Virtual Tour" table is inserted in front of them on most report pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.functions.text import (
    NBSP,
    STRIP_PATTERN,
    delete_chars,
    parse_python_int,
    py_strip,
    remove_quotes,
    title_case,
)
from docharvest.operators.pages import LEGACY_REPORT_URL
from docharvest.schemas import SNAPSHOT_FIELDS

# Photo host that serves full-size listing photos.
PHOTO_BASE_URL = "https://photos.mlsportal.example/M/Images"
# A listing's URLs are one value of its stored row, and Spark's rows hold 2 GB at
# most.  A label that claims more photos than fit there is quarantined with an
# image_urls error instead of failing the run.
MAX_PHOTOS = 20_000_000
# Photo numbers that are listed at once.
PHOTO_BLOCK = 10_000

# Header/value table pairs: (header table, value table, positional columns).
# Positional columns bind to the pair at their index; three columns bind by
# the header text instead.
HEADER_GROUP_A = (15, 16, {0: "bedrooms", 1: "full_baths", 2: "half_baths", 3: "master_bath", 4: "for_lease"})
HEADER_GROUP_B = (17, 18, {1: "approx_lot_dimensions", 2: "sewer", 3: "water_source", 4: "style"})
NAMED_HEADERS = {"tax_condo_num": ("A", "Tax Condo #"), "taxes": ("B", "Taxes"), "sub_Style": ("B", "Sub-Style")}

# Positional cells (column, table, td ordinal).
ROOM_CELLS = [
    ("monthly_maintenance", 19, 1), ("maintenance_includes", 19, 3),
    ("ground_floor", 20, 1), ("elementary_school", 20, 3),
    ("first_floor", 21, 1), ("jr_highschool", 21, 3),
    ("second_floor", 22, 1), ("high_school", 22, 3),
    ("third_floor", 23, 1), ("basement", 24, 1),
    ("assessments", 25, 1), ("municipal_assessment", 25, 3), ("easements", 25, 5),
    ("items_included", 26, 1), ("items_not_included", 26, 3),
]
BUILDING_CELLS = [
    ("building_complex", 28, 1), ("unit_num", 28, 3), ("model_line", 28, 5),
    ("approx_unit_sqtf", 29, 1), ("underlying_mtg", 29, 3), ("yrs_remaining", 29, 5),
    ("number_of_shares", 30, 1), ("number_of_stories", 30, 3), ("stairs", 30, 5),
    ("building_assoc_charges", 31, 1), ("board_finance_requirements", 31, 3),
    ("management_company", 32, 1), ("management_phone", 32, 3),
]
FEATURE_CELLS = [
    ("waterfront", 34, 1), ("garage", 34, 3), ("life_style", 35, 1),
    ("heating", 36, 1), ("cooling", 36, 3), ("fireplace", 37, 1),
    ("basement_features", 37, 3), ("building_amenities", 38, 1),
    ("maintenance_included", 38, 3), ("appliances_included", 39, 1),
    ("year_built", 40, 1), ("ownership", 40, 3), ("floor_plan", 41, 1),
    ("views", 41, 3), ("misc", 42, 1), ("pets", 42, 3),
    ("laundry", 43, 1), ("possession", 43, 3),
]
# Room cells keep NBSP in this column and default to 'empty' in that one.
NBSP_KEPT = {"monthly_maintenance"}
EMPTY_DEFAULT = {"easements"}

# Labelled values of the summary box, in stored order: (column, label regex).
BOX_LABELS = [
    ("last_price", r"(?<!Orig )LP:"),
    ("ml_num", r"\QML#:\E"),
    ("address", r"\QAddr:\E"),
    ("town", r"\QTown:\E"),
    ("zipcode", r"\QZip:\E"),
    ("county", r"\QCounty:\E"),
    ("county_locale", r"\QCounty Locale#:\E"),
    ("areacode", r"\QArea#:\E"),
    ("direct", r"\QDirect:\E"),
    ("original_lp", r"\QOrig LP:\E"),
    ("days_on_mkt", r"\QDOM:\E"),
]
PRICE_FIELDS = {"last_price", "original_lp"}
INTEGER_FIELDS = {"last_price", "original_lp", "days_on_mkt"}


# -- layout offset ------------------------------------------------------------
def layout_offset(text: Column | str = "text", url: Column | str = "url", exempt_url: str = LEGACY_REPORT_URL) -> Column:
    """1 when the listing text mentions both 'virtual' and 'tour' (anywhere,
    even inside other words) and the page is not the exempt legacy URL."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    url_c = F.col(url) if isinstance(url, str) else url
    shifted = lower.contains("virtual") & lower.contains("tour") & ~url_c.eqNullSafe(F.lit(exempt_url))
    return F.when(shifted, F.lit(1)).otherwise(F.lit(0))


def with_layout_offset(listings: DataFrame, exempt_url: str = LEGACY_REPORT_URL) -> DataFrame:
    return listings.withColumn("layout_offset", layout_offset("text", "url", exempt_url))


# -- table / cell access -------------------------------------------------------
def table_at(t: int, shifted: bool = True) -> Column:
    index = F.col("layout_offset") + F.lit(t) if shifted else F.lit(t)
    return F.get(F.col("tables"), index)


def _cell(name: str, t: int, c: int, strip: bool) -> Column:
    """Cell ``c`` of table ``t``: '$' and ',' deleted, NBSP to 'empty'.

    Written as SQL text, since 46 cells of nested calls are slow to build.
    """
    value = f"translate(get(get(tables, layout_offset + {t}).cells, {c}), '$,', '')"
    if name not in NBSP_KEPT:
        value = f"replace({value}, '{NBSP}', 'empty')"
    if strip:
        value = f"regexp_replace({value}, r'{STRIP_PATTERN}', '')"
    if name in EMPTY_DEFAULT:
        value = f"coalesce({value}, 'empty')"
    return F.expr(value).alias(name)


def room_fields() -> list[Column]:
    """Cells of tables 19-26, not stripped."""
    return [_cell(n, t, c, strip=False) for n, t, c in ROOM_CELLS]


def building_fields() -> list[Column]:
    """Cells of tables 28-32, stripped."""
    return [_cell(n, t, c, strip=True) for n, t, c in BUILDING_CELLS]


def feature_fields() -> list[Column]:
    """Cells of tables 34-43, stripped."""
    return [_cell(n, t, c, strip=True) for n, t, c in FEATURE_CELLS]


# -- header/value groups -------------------------------------------------------
def _tokens(text: Column) -> Column:
    return F.filter(F.split(text, "\n\t"), lambda x: x != F.lit("\n"))


def _prepared_group(header_t: int, value_t: int, header_fix: tuple[str, str]) -> tuple[Column, Column]:
    header_text = F.replace(table_at(header_t).getField("text"), F.lit(header_fix[0]), F.lit(header_fix[1]))
    value_text = F.replace(
        F.replace(table_at(value_t).getField("text"), F.lit("#\n\n"), F.lit("#")),
        F.lit(NBSP),
        F.lit("empty"),
    )
    headers, values = _tokens(header_text), _tokens(value_text)
    n = F.least(F.size(headers), F.size(values))
    return F.slice(headers, 1, n), F.slice(values, 1, n)


def _named_value(headers: Column, values: Column, header: str) -> Column:
    pairs = F.zip_with(headers, values, lambda h, v: F.struct(h.alias("h"), v.alias("v")))
    matches = F.filter(pairs, lambda p: p.getField("h") == F.lit(header))
    return F.get(F.reverse(matches), 0).getField("v")


def header_fields() -> list[Column]:
    """The twelve header/value fields in stored order.

    Tables 15/16 and 17/18 (plus the layout offset) hold a row of headers and
    a row of values; their text is split on newline+tab and paired up to the
    shorter list.  'Tax Condo #', 'Taxes' and 'Sub-Style' bind by header name
    (last pair wins) and default to 'empty'; the rest bind by position.
    """
    a_h, a_v = _prepared_group(HEADER_GROUP_A[0], HEADER_GROUP_A[1], ("#\n\n", "#"))
    b_h, b_v = _prepared_group(HEADER_GROUP_B[0], HEADER_GROUP_B[1], ("Sub-Style\n\n", "Sub-Style"))
    groups = {"A": (a_h, a_v), "B": (b_h, b_v)}
    cols = {}
    for pos, name in HEADER_GROUP_A[2].items():
        cols[name] = F.get(a_v, pos)
    for pos, name in HEADER_GROUP_B[2].items():
        cols[name] = F.get(b_v, pos)
    for name, (group, header) in NAMED_HEADERS.items():
        value = _named_value(*groups[group], header)
        if name == "taxes":
            value = delete_chars(value, "$,")
        else:
            value = F.replace(value, F.lit("\n\n"), F.lit(""))
        cols[name] = F.coalesce(value, F.lit("empty"))
    order = [
        "bedrooms", "full_baths", "half_baths", "master_bath", "for_lease", "tax_condo_num",
        "taxes", "approx_lot_dimensions", "sewer", "water_source", "style", "sub_Style",
    ]
    return [cols[n].alias(n) for n in order]


# -- summary box --------------------------------------------------------------
def _box_text() -> Column:
    return F.replace(py_strip(F.col("box_text")), F.lit("\t"), F.lit(""))


def box_fields() -> list[Column]:
    """The eleven labelled values: each is the line after its label.

    Prices lose '$' and ','; prices and days on market must then be whole
    numbers.  Text values are stripped; county is title-cased per letter run.
    A missing box or label, or an unparsable number, gives NULL.
    """
    box = _box_text()
    out = []
    for name, label in BOX_LABELS:
        pattern = label + r"\n([^\n]*)"
        raw = F.when(box.rlike(pattern), F.regexp_extract(box, pattern, 1))
        if name in PRICE_FIELDS:
            value = parse_python_int(delete_chars(raw, "$,"))
        elif name == "days_on_mkt":
            value = parse_python_int(raw)
        elif name == "county":
            value = py_strip(title_case(raw))
        else:
            value = py_strip(raw)
        out.append(value.alias(name))
    return out


# -- listing id, photos --------------------------------------------------------
def listing_id() -> Column:
    """Id of the first div inside table 1 (the photo table; no offset)."""
    return table_at(1, shifted=False).getField("first_div_id")


def photo_count(listing_id_col: Column | None = None) -> Column:
    """Count shown in div ``CountDiv<listing id>``: NBSP+'HD' removed, the last
    white-space separated token read as an integer."""
    lid = listing_id() if listing_id_col is None else listing_id_col
    div = F.get(
        F.filter(F.col("divs"), lambda d: d.getField("id") == F.concat(F.lit("CountDiv"), lid)), 0
    )
    text = F.replace(div.getField("text"), F.lit(NBSP + "HD"), F.lit(""))
    token = F.regexp_extract(text, r"(?U)([^\s\x1c-\x1f]+)[\s\x1c-\x1f]*$", 1)
    return parse_python_int(F.when(token != F.lit(""), token))


def photo_urls(lid: Column, count: Column, base_url: str = PHOTO_BASE_URL) -> Column:
    """Full-size photo URLs 1..count; with no readable id or count, the first
    image's src alone; NULL when that is missing too."""
    bounded = F.least(F.greatest(count, F.lit(1)), F.lit(MAX_PHOTOS)).cast("int")
    urls = F.transform(
        F.sequence(F.lit(1), bounded),
        lambda k: F.concat(F.lit(base_url + "/"), lid, F.lit("."), k.cast("string"), F.lit(".JPG?v=1")),
    )
    return (
        F.when(lid.isNotNull() & count.isNotNull(),
               F.when(count > MAX_PHOTOS, F.lit(None).cast("array<string>"))
               .when(count >= 1, urls)
               .otherwise(F.array().cast("array<string>")))
        .when(F.col("first_img_src").isNotNull(), F.array(F.col("first_img_src")))
    )


def photo_facts() -> list[Column]:
    """What a listing's photo URLs are made of: its portal id, photo count and first image."""
    lid = listing_id()
    return [lid.alias("listing_id"), photo_count(lid).alias("photo_count"), F.col("first_img_src")]


def expand_image_urls(facts: DataFrame, base_url: str = PHOTO_BASE_URL, key=("page_id", "listing_no")) -> DataFrame:
    """One row per photo with its 1-based ``photo_no``, from ``photo_facts``.

    A listing with count 0 or no usable image gives no row.  Numbers come in
    blocks, so a large count needs no large array; a count beyond what ``photo_no``
    can hold gives none.
    """
    readable = F.col("listing_id").isNotNull() & F.col("photo_count").isNotNull()
    count = F.when(readable, F.col("photo_count")).when(F.col("first_img_src").isNotNull(), 1)
    counted = facts.select("*", readable.alias("readable"), count.alias("n")).where(F.col("n").between(1, 2**31 - 1))
    blocks = counted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "n", F.lit(PHOTO_BLOCK).cast("long"))))
    each = blocks.withColumn("photo_no", F.explode(F.sequence("first", F.least("n", F.col("first") + PHOTO_BLOCK - 1))))
    numbered = F.concat(F.lit(f"{base_url}/"), "listing_id", F.lit("."), F.col("photo_no").cast("string"), F.lit(".JPG?v=1"))
    return each.select(*key, F.col("photo_no").cast("int").alias("photo_no"), F.when(F.col("readable"), numbered).otherwise(F.col("first_img_src")).alias("url"))


# -- whole records ---------------------------------------------------------------
def typed_record_columns(base_url: str = PHOTO_BASE_URL) -> list[Column]:
    """All 70 fields with integers typed and photos as an array, plus errors."""
    lid = listing_id()
    count = photo_count(lid)
    cols = header_fields() + room_fields() + building_fields() + feature_fields() + box_fields()
    cols.append(photo_urls(lid, count, base_url).alias("image_urls"))
    return cols


def errors_column(names: list[str] = SNAPSHOT_FIELDS) -> Column:
    """Names (in stored order) of the fields that are NULL."""
    flags = ", ".join(f"if({n} is null, '{n}', null)" for n in names)
    return F.expr(f"array_compact(array({flags}))")


def stored_text(name: str) -> Column:
    """A typed field as the text the snapshot table stores (quotes removed)."""
    c = F.col(name)
    if name in INTEGER_FIELDS:
        text = c.cast("string")
    elif name == "image_urls":
        text = F.array_join(c, "||")
    else:
        text = c
    return remove_quotes(text)
