"""From report pages to listing records.

``listing_frame`` is the shared front half of every listing job: title
filter (JVM), one parse per page (Python), layout offset (JVM).  The record
builders then read fields with native expressions.  Copies of a page are
normally removed in the scan (``pages.drop_page_copies``); when that is not
possible, ``dedupe_listings`` removes them from the final rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.operators import fields
from docharvest.operators.pages import LEGACY_REPORT_URL, LISTING_SCHEMA, REPORT_TITLE, explode_listings, report_pages
from docharvest.schemas import (
    BOX_FIELDS,
    BUILDING_FIELDS,
    FEATURE_FIELDS,
    HEADER_FIELDS,
    ROOM_FIELDS,
    SNAPSHOT_FIELDS,
)

LISTING_KEY = ["page_id", "listing_no"]
# Stored fields that are typed as integers or arrays in a typed record.
TYPED_NON_TEXT = ["last_price", "original_lp", "days_on_mkt", "image_urls"]
TEXT_FIELDS = [f for f in SNAPSHOT_FIELDS if f not in TYPED_NON_TEXT]


def listing_frame(
    pages: DataFrame,
    exempt_url: str = LEGACY_REPORT_URL,
    title: str = REPORT_TITLE,
    carry=("url",),
    schema=LISTING_SCHEMA,
) -> DataFrame:
    """Exploded listings of every report page, with ``layout_offset`` if their text is in ``schema``."""
    carry = tuple(dict.fromkeys(("url", *carry)))
    listings = explode_listings(report_pages(pages, title), carry=carry, schema=schema)
    return fields.with_layout_offset(listings, exempt_url) if "text" in schema.names else listings


def dedupe_listings(df: DataFrame) -> DataFrame:
    """One row per (page_id, listing_no); copies of a page give equal rows."""
    return df.dropDuplicates(LISTING_KEY)


def typed_records(listings: DataFrame, photo_base_url: str = fields.PHOTO_BASE_URL, keep=()) -> DataFrame:
    """All 70 fields, typed, plus ``errors``: the NULL fields in stored order."""
    rec = listings.select(*LISTING_KEY, *keep, *fields.typed_record_columns(photo_base_url))
    return rec.withColumn("errors", fields.errors_column())


def stored_fields_array() -> Column:
    """The 70 fields as the snapshot table stores them, in stored order."""
    return F.array(*[fields.stored_text(n) for n in SNAPSHOT_FIELDS])


def stamp_snapshot_date(df: DataFrame, snapshot_date) -> DataFrame:
    """Give every row the run's ``snapshot_date`` (a date, text or column)."""
    value = snapshot_date if isinstance(snapshot_date, Column) else F.lit(snapshot_date)
    return df.withColumn("snapshot_date", value.cast("date"))


def snapshot_rows(records: DataFrame, snapshot_date, keep=()) -> DataFrame:
    """Error-free typed records as ``page_id, listing_no, snapshot_date,
    ml_num, fields`` with the stored text values."""
    ok = stamp_snapshot_date(records.where(F.size("errors") == 0), snapshot_date)
    return ok.select(
        *LISTING_KEY,
        *keep,
        "snapshot_date",
        fields.stored_text("ml_num").alias("ml_num"),
        stored_fields_array().alias("fields"),
    )


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union of batches aligned by column name; a column missing from a
    batch is NULL there.  No de-duplication."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Records that cannot be stored whole, with the failed field names."""
    return records.where(F.size("errors") > 0).select(*LISTING_KEY, "ml_num", "errors")


def fields_to_columns(df: DataFrame, keep=("snapshot_date",)) -> DataFrame:
    """Unpack a ``fields`` array into the 70 named text columns."""
    return df.select(
        *keep, *[F.col("fields").getItem(i).alias(n) for i, n in enumerate(SNAPSHOT_FIELDS)]
    )


def columns_to_fields(df: DataFrame, keep=("snapshot_date", "ml_num")) -> DataFrame:
    """Pack the 70 named text columns into one ``fields`` array."""
    return df.select(*keep, F.array(*[F.col(n) for n in SNAPSHOT_FIELDS]).alias("fields"))


__all__ = [
    "BOX_FIELDS",
    "BUILDING_FIELDS",
    "FEATURE_FIELDS",
    "HEADER_FIELDS",
    "ROOM_FIELDS",
    "TEXT_FIELDS",
    "listing_frame",
    "dedupe_listings",
    "typed_records",
    "snapshot_rows",
    "stamp_snapshot_date",
    "union_batches",
    "quarantine_rows",
    "fields_to_columns",
    "columns_to_fields",
]
