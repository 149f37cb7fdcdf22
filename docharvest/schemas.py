"""Declared schemas of the input tables and the stored snapshot layout."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PORTAL_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("session_id", LongType()),
        StructField("account", StringType()),
        StructField("url", StringType()),
        StructField("captured_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("html", StringType()),
    ]
)

MAIL_MESSAGES = StructType(
    [
        StructField("msg_id", StringType()),
        StructField("mailbox", StringType()),
        StructField("thread_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("exported_at", TimestampType()),
        StructField("labels", ArrayType(StringType())),
        StructField("snippet", StringType()),
        StructField("raw", StringType()),
    ]
)

AGENT_SENDERS = StructType(
    [
        StructField("agent_id", LongType()),
        StructField("from_header", StringType()),
        StructField("display_name", StringType()),
        StructField("office", StringType()),
        StructField("login_base_url", StringType()),
        StructField("active", BooleanType()),
        StructField("added_at", TimestampType()),
    ]
)

# The 70 stored text fields of a listing snapshot, in stored column order.
HEADER_FIELDS = [
    "bedrooms", "full_baths", "half_baths", "master_bath", "for_lease", "tax_condo_num",
    "taxes", "approx_lot_dimensions", "sewer", "water_source", "style", "sub_Style",
]
ROOM_FIELDS = [
    "monthly_maintenance", "maintenance_includes", "ground_floor", "elementary_school",
    "first_floor", "jr_highschool", "second_floor", "high_school", "third_floor", "basement",
    "assessments", "municipal_assessment", "easements", "items_included", "items_not_included",
]
BUILDING_FIELDS = [
    "building_complex", "unit_num", "model_line", "approx_unit_sqtf", "underlying_mtg",
    "yrs_remaining", "number_of_shares", "number_of_stories", "stairs",
    "building_assoc_charges", "board_finance_requirements", "management_company",
    "management_phone",
]
FEATURE_FIELDS = [
    "waterfront", "garage", "life_style", "heating", "cooling", "fireplace",
    "basement_features", "building_amenities", "maintenance_included", "appliances_included",
    "year_built", "ownership", "floor_plan", "views", "misc", "pets", "laundry", "possession",
]
BOX_FIELDS = [
    "last_price", "ml_num", "address", "town", "zipcode", "county", "county_locale",
    "areacode", "direct", "original_lp", "days_on_mkt",
]
SNAPSHOT_FIELDS = (
    HEADER_FIELDS + ROOM_FIELDS + BUILDING_FIELDS + FEATURE_FIELDS + BOX_FIELDS + ["image_urls"]
)
assert len(SNAPSHOT_FIELDS) == 70

LISTING_HISTORY = StructType(
    [StructField("snapshot_date", DateType())]
    + [StructField(name, StringType()) for name in SNAPSHOT_FIELDS]
)
