"""Page-level operators: title filters, listing split, link extraction.

Only ``explode_listings`` and ``extract_links`` run Python (one
``html.parser`` pass per page inside ``mapInArrow``).  Everything in front of
them, in particular the title filter, runs in the JVM, so only the pages that
need parsing cross into Python, and only the three columns the parser reads.

Copies of a capture (rows sharing a ``page_id``) are identical.
``drop_page_copies`` keeps one of each in the scan itself, using a bounded,
broadcast list of the duplicated ids, so whole pages are never shuffled to
remove them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from docharvest.functions.html import html_title, listing_span_ids, normalize_newlines
from docharvest.operators import python_tasks
from docharvest.operators.partitioning import in_small_batches, keep_one_per_key_in_scan

# Page titles that tell report pages and landing pages apart, and the class
# of the print icon that links a landing page to its report.
REPORT_TITLE = "Customer Report"
LANDING_TITLE = "Dashboard | Agent Hub"
PRINT_ICON_CLASS = "icon-print-report"
# Report pages with the legacy PDF layout share this URL; their listings never
# carry the virtual-tour shift.
LEGACY_REPORT_URL = "https://members.mlsportal.example/reportsPDF.asp"

TABLE_TYPE = StructType(
    [
        StructField("text", StringType()),
        StructField("first_div_id", StringType()),
        StructField("cells", ArrayType(StringType())),
    ]
)
DIV_TYPE = StructType([StructField("id", StringType()), StructField("text", StringType())])
LISTING_SCHEMA = StructType(
    [
        StructField("listing_no", IntegerType()),
        StructField("text", StringType()),
        StructField("box_text", StringType()),
        StructField("first_img_src", StringType()),
        StructField("divs", ArrayType(DIV_TYPE)),
        StructField("tables", ArrayType(TABLE_TYPE)),
    ]
)
# What some jobs read of a listing: no cells, and no text but that of its divs.
BARE_TABLES = StructField("tables", ArrayType(StructType([StructField("first_div_id", StringType())])))
SPAN_SCHEMA = StructType([LISTING_SCHEMA["listing_no"], BARE_TABLES])
PHOTO_SCHEMA = StructType([*(LISTING_SCHEMA[c] for c in ("listing_no", "first_img_src", "divs")), BARE_TABLES])
TEXT_SCHEMA = StructType([LISTING_SCHEMA["listing_no"], LISTING_SCHEMA["text"]])
LINK_TYPE = StructType(
    [
        StructField("order", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("tag", StringType()),
        StructField("href", StringType()),
        StructField("text", StringType()),
        StructField("css_class", StringType()),
    ]
)
PAGE_LINKS_FIELDS = [StructField("links", ArrayType(LINK_TYPE))]


# Duplicated page ids broadcast at most when removing copies at the scan
# (16 bytes of identity plus the id each, well under 100 MB).
MAX_COPY_KEYS = 2_000_000


def drop_page_copies(pages: DataFrame, max_keys: int | None = None) -> tuple[DataFrame, bool]:
    """Keep one stored copy of each capture, without shuffling pages.

    ``pages`` must come straight from a Parquet scan.  Copies share a
    page_id and are identical, so any one will do: a narrow aggregation over
    ``(page_id, file, row index)`` finds the ids stored more than once and
    the physical copy to keep; that (checked, bounded) list is broadcast and
    applied as a filter in the same scan.  Returns ``(pages, True)``, or
    ``(pages, False)`` unchanged when more than ``max_keys`` ids have copies,
    in which case callers remove copies after extraction instead.
    ``max_keys`` defaults to ``MAX_COPY_KEYS``.
    """
    return keep_one_per_key_in_scan(pages, ["page_id"], max_keys=MAX_COPY_KEYS if max_keys is None else max_keys)


def page_title(html: Column | str = "html") -> Column:
    """First title of a page, white space collapsed and trimmed."""
    return html_title(html)


def filter_pages_by_title(pages: DataFrame, title: str) -> DataFrame:
    """Pages with non-null html whose normalised first title equals ``title``
    exactly (case-sensitive).  Adds the normalised ``title`` column."""
    return pages.where(F.col("html").isNotNull()).withColumn(
        "title", page_title("html")
    ).where(F.col("title") == F.lit(title))


def report_pages(pages: DataFrame, title: str = REPORT_TITLE) -> DataFrame:
    """Successful captures titled as a report page (copies not yet removed)."""
    return filter_pages_by_title(pages.where(F.col("http_status") == 200), title)


def landing_pages(pages: DataFrame, title: str = LANDING_TITLE) -> DataFrame:
    """Successful captures titled as the portal's landing page."""
    return filter_pages_by_title(pages.where(F.col("http_status") == 200), title)


def count_listings(pages: DataFrame) -> DataFrame:
    """``page_id, listing_count``: distinct ``L<n>`` span ids per page.

    Pure JVM regular expressions over the page text; pages without listings
    give 0.  No shuffle.
    """
    return pages.select(
        "page_id", F.size(listing_span_ids("html")).cast("int").alias("listing_count")
    )


def explode_listings(
    pages: DataFrame, carry=("url",), schema: StructType = LISTING_SCHEMA
) -> DataFrame:
    """One row per listing span of each page: ``page_id``, the ``carry``
    columns of its page, then the fields of ``schema``, which may be a part of
    ``LISTING_SCHEMA``.

    ``tables`` lists the listing's table elements in start-tag order, nested
    ones included; each has its text, the id of its first div and the first
    text child of each td descendant.  The first span wins on a repeated
    listing number.  Copies of a page are not removed here.
    """
    keep = ["page_id", *carry]
    narrow = in_small_batches(pages).select(*keep, normalize_newlines("html").alias("html"))
    out_schema = StructType([narrow.schema[c] for c in keep] + list(schema.fields))
    return narrow.mapInArrow(python_tasks.listing_batches(arrow_schema(out_schema)), out_schema)


def extract_links(
    pages: DataFrame, extra_class: str | None = None, carry=()
) -> DataFrame:
    """One row per page: ``page_id``, the ``carry`` columns and ``links``.

    ``links`` holds every anchor, plus every element whose class attribute
    holds the token ``extra_class``, outside comments and scripts, in
    document order.  ``pos`` numbers anchors from 0 (NULL for other
    elements); ``order`` numbers all listed elements.  ``href`` has its
    entities decoded; ``text`` is the descendant text, white space collapsed.
    """
    keep = ["page_id", *carry]
    narrow = in_small_batches(pages).select(*keep, normalize_newlines("html").alias("html"))
    out_schema = StructType([narrow.schema[c] for c in keep] + PAGE_LINKS_FIELDS)
    fn = python_tasks.link_batches(arrow_schema(out_schema), extra_class)
    return narrow.mapInArrow(fn, out_schema)


def arrow_schema(spark_schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark_schema)
