"""Listing extraction jobs over the portal page archive.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``portal_pages.parquet``, and returns a DataFrame keyed by
``(page_id, listing_no)``.  All of them share one plan shape: scan with a
declared schema, title filter in the JVM, one Python parse per report page,
native field expressions.  Page copies are removed in the scan (or, for
archives with very many copies, from the final rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.functions.rows import utc_date
from docharvest.operators import fields, records
from docharvest.operators.pages import (
    LEGACY_REPORT_URL,
    LISTING_SCHEMA,
    PHOTO_SCHEMA,
    SPAN_SCHEMA,
    TEXT_SCHEMA,
    count_listings,
    drop_page_copies,
    report_pages,
)
from docharvest.schemas import BUILDING_FIELDS, FEATURE_FIELDS, HEADER_FIELDS, ROOM_FIELDS
from docharvest.operators.partitioning import spread
from docharvest.sources.tables import read_portal_pages, table_path

KEY = records.LISTING_KEY


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, bool]:
    """Page archive with copies removed at the scan when that is cheap."""
    scan = read_portal_pages(spark, table_path(tables_dir, "portal_pages"))
    pages, unique = drop_page_copies(scan)
    return spread(pages, scan), unique


class _Listings:
    """Exploded listings plus whether page copies still need removing.

    ``pages`` replaces the page archive in ``tables_dir``; ``schema`` is what
    the job reads of a listing.
    """

    def __init__(self, spark, tables_dir, exempt_url=LEGACY_REPORT_URL, carry=("url",), schema=LISTING_SCHEMA, pages=None):
        pages, self.unique = _pages(spark, tables_dir) if pages is None else (pages, False)
        self.df = records.listing_frame(pages, exempt_url=exempt_url, carry=carry, schema=schema)

    def finish(self, df: DataFrame) -> DataFrame:
        """Remove copies on the final rows unless the scan already did."""
        return df if self.unique else records.dedupe_listings(df)


def listing_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing span with the number of tables inside it."""
    ls = _Listings(spark, tables_dir, schema=SPAN_SCHEMA)
    return ls.finish(ls.df.select(*KEY, F.size("tables").cast("int").alias("table_count")))


def listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's portal id: the id of the first div in its photo table."""
    ls = _Listings(spark, tables_dir, schema=SPAN_SCHEMA)
    return ls.finish(ls.df.select(*KEY, fields.listing_id().alias("listing_id")))


def listing_photo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's photo count, read from its ``CountDiv<id>`` label."""
    ls = _Listings(spark, tables_dir, schema=PHOTO_SCHEMA)
    return ls.finish(ls.df.select(*KEY, fields.photo_count().alias("photo_count")))


def listing_photo_urls(
    spark: SparkSession, tables_dir: str, img_base: str = fields.PHOTO_BASE_URL
) -> DataFrame:
    """One row per full-size photo URL of each listing (1-based ``photo_no``)."""
    ls = _Listings(spark, tables_dir, schema=PHOTO_SCHEMA)
    return fields.expand_image_urls(ls.finish(ls.df.select(*KEY, *fields.photo_facts())), img_base)


def listing_layout_offsets(
    spark: SparkSession, tables_dir: str, exempt_url: str = LEGACY_REPORT_URL
) -> DataFrame:
    """Whether a virtual-tour table shifts each listing's field tables."""
    ls = _Listings(spark, tables_dir, exempt_url, schema=TEXT_SCHEMA)
    return ls.finish(ls.df.select(*KEY, F.col("layout_offset").cast("int")))


def listing_box_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven labelled summary values of each listing."""
    ls = _Listings(spark, tables_dir)
    return ls.finish(ls.df.select(*KEY, *fields.box_fields()))


def listing_header_fields(
    spark: SparkSession, tables_dir: str, exempt_url: str = LEGACY_REPORT_URL
) -> DataFrame:
    """The twelve header/value fields of each listing."""
    ls = _Listings(spark, tables_dir, exempt_url)
    df = ls.df.select(*KEY, *fields.header_fields())
    assert df.columns[2:] == HEADER_FIELDS
    return ls.finish(df)


def listing_room_fields(
    spark: SparkSession, tables_dir: str, exempt_url: str = LEGACY_REPORT_URL
) -> DataFrame:
    """The fifteen maintenance, floor, school and assessment cells."""
    ls = _Listings(spark, tables_dir, exempt_url)
    df = ls.df.select(*KEY, *fields.room_fields())
    assert df.columns[2:] == ROOM_FIELDS
    return ls.finish(df)


def listing_building_fields(
    spark: SparkSession, tables_dir: str, exempt_url: str = LEGACY_REPORT_URL
) -> DataFrame:
    """The thirteen building, unit and management cells."""
    ls = _Listings(spark, tables_dir, exempt_url)
    df = ls.df.select(*KEY, *fields.building_fields())
    assert df.columns[2:] == BUILDING_FIELDS
    return ls.finish(df)


def listing_feature_fields(
    spark: SparkSession, tables_dir: str, exempt_url: str = LEGACY_REPORT_URL
) -> DataFrame:
    """The eighteen feature and amenity cells."""
    ls = _Listings(spark, tables_dir, exempt_url)
    df = ls.df.select(*KEY, *fields.feature_fields())
    assert df.columns[2:] == FEATURE_FIELDS
    return ls.finish(df)


def typed_listing_records(
    spark: SparkSession,
    tables_dir: str,
    exempt_url: str = LEGACY_REPORT_URL,
    img_base: str = fields.PHOTO_BASE_URL,
    carry=("url",),
    pages: DataFrame | None = None,
) -> DataFrame:
    """Every listing as a typed 70-field record with ``errors`` (copies removed)."""
    ls = _Listings(spark, tables_dir, exempt_url, carry=carry, pages=pages)
    keep = [c for c in carry if c != "url"]
    return ls.finish(records.typed_records(ls.df, img_base, keep=keep))


def listing_records_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records before quote removal: integers typed, photos as a list,
    the other 66 fields as text in stored order, and the failed fields."""
    rec = typed_listing_records(spark, tables_dir)
    return rec.select(
        *KEY,
        "last_price",
        "original_lp",
        "days_on_mkt",
        F.coalesce("image_urls", F.array().cast("array<string>")).alias("image_urls"),
        F.array(*[F.col(n) for n in records.TEXT_FIELDS]).alias("text_fields"),
        "errors",
    )


def listing_extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that cannot be stored whole, with the fields that failed."""
    return records.quarantine_rows(typed_listing_records(spark, tables_dir))


def listing_count_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct listing spans on each report page (0 allowed).

    The output is one small row per page, so copies are removed from these
    rows (a map-side combined shuffle of ids and counts) rather than in the
    scan.
    """
    pages = spread(read_portal_pages(spark, table_path(tables_dir, "portal_pages")))
    return count_listings(report_pages(pages)).dropDuplicates(["page_id"])


def listing_quarantine_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC capture day: listings extracted, listings quarantined for
    extraction errors, and the quarantined share.

    A rise in the share is the first sign that the portal's report layout
    changed; this reads the page archive directly instead of waiting for
    gaps in the stored history.
    """
    rec = typed_listing_records(spark, tables_dir, carry=("url", "captured_at"))
    per_day = rec.groupBy(utc_date("captured_at").alias("day")).agg(
        F.count("*").alias("listings"),
        F.count_if(F.size("errors") > 0).alias("quarantined"),
    )
    return per_day.withColumn("quarantine_rate", F.col("quarantined") / F.col("listings"))
