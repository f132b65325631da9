"""Explicit table schemas. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
UTC_TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 64 stored ad fields. Names match those used by the listing service.
RAW_LISTINGS_SCHEMA = build_schema(
    ad_id=LONG,
    list_id=LONG,
    list_time=DATE,
    date=STRING,
    account_id=LONG,
    account_oid=STRING,
    account_name=STRING,
    state=STRING,
    subject=STRING,
    body=STRING,
    category=LONG,
    category_name=STRING,
    area=LONG,
    area_name=STRING,
    region=LONG,
    region_name=STRING,
    company_ad=STRING,
    type=STRING,
    price=DOUBLE,
    price_string=STRING,
    number_of_images=DOUBLE,
    rooms=DOUBLE,
    property_legal_document=STRING,
    size=DOUBLE,
    region_v2=LONG,
    area_v2=LONG,
    ward=LONG,
    ward_name=STRING,
    direction=STRING,
    toilets=DOUBLE,
    floors=DOUBLE,
    price_million_per_m2=DOUBLE,
    house_type=STRING,
    furnishing_sell=STRING,
    width=DOUBLE,
    length=DOUBLE,
    contain_videos=STRING,
    location=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    phone_hidden=STRING,
    owner=STRING,
    street_number=STRING,
    street_name=STRING,
    streetnumber_display=STRING,
    living_size=DOUBLE,
    detail_address=STRING,
    has_video=BOOLEAN,
    special_display=BOOLEAN,
    apartment_type=STRING,
    property_status=STRING,
    company_logo=STRING,
    land_type=STRING,
    projectid=LONG,
    project_oid=STRING,
    block=STRING,
    floornumber=STRING,
    balconydirection=STRING,
    unitnumber=STRING,
    projectimages=STRING,
    address=STRING,
    unitnumber_display=STRING,
    apartment_feature=STRING,
    commercial_type=STRING,
)

# Variable-length text columns of an ad, as opposed to its codes and flags.
FREE_TEXT_COLUMNS = (
    "date",
    "ward_name",
    "price_string",
    "location",
    "street_number",
    "street_name",
    "detail_address",
    "address",
    "company_logo",
    "projectimages",
    "account_name",
    "subject",
    "body",
)

# Known listing service fields that are intentionally not stored.
SKIPPED_AD_FIELDS = (
    "params",
    "pty_jupiter",
    "label_campaigns",
    "special_display_images",
    "ad_labels",
    "pty_characteristics",
    "image",
    "webp_image",
    "videos",
    "avatar",
    "zero_deposit",
    "protection_entitlement",
    "escrow_can_deposit",
)

LISTING_PAGES_SCHEMA = build_schema(
    page_id=LONG,
    crawl_id=LONG,
    fetched_at=UTC_TIMESTAMP,
    region_v2=LONG,
    area_v2=LONG,
    page_no=INT,
    payload=STRING,
)

AD_SIGHTINGS_SCHEMA = build_schema(
    sighting_id=LONG,
    fetched_at=UTC_TIMESTAMP,
    ad_id=LONG,
    list_id=LONG,
    account_id=LONG,
    list_time=LONG,
    state=STRING,
    category=LONG,
    region=LONG,
    area=LONG,
    region_v2=LONG,
    area_v2=LONG,
    ward=LONG,
    price=DOUBLE,
    price_million_per_m2=DOUBLE,
    size=DOUBLE,
    rooms=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    special_display=BOOLEAN,
    has_video=BOOLEAN,
)

WAREHOUSE_LOADS_SCHEMA = build_schema(
    list_time=DATE,
    region_v2=LONG,
    area_v2=LONG,
    sources=STRING,
    loaded_at=UTC_TIMESTAMP,
)

PLACE_NAMES_SCHEMA = build_schema(
    ward_name=STRING, area_name=STRING, region_name=STRING
)

WARD_INFO_SCHEMA = build_schema(
    build_schema(area_v2=LONG, ward=LONG),
    PLACE_NAMES_SCHEMA,
    centre_latitude=DOUBLE,
    centre_longitude=DOUBLE,
)

DISTRICTS_SCHEMA = build_schema(
    area_v2=LONG, area_name=STRING, region_v2=LONG, region_name=STRING
)

SEGMENT_DAY_SCHEMA = build_schema(
    region_v2=LONG, area_v2=LONG, ward=LONG, list_time=DATE, category=LONG
)

HOUSE_SCHEMA = build_schema(
    build_schema(ad_id=LONG),
    SEGMENT_DAY_SCHEMA,
    price=DOUBLE,
    price_million_per_m2=DOUBLE,
    size=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    rooms=DOUBLE,
    sources=STRING,
)

HOUSE_ANALYSIS_SCHEMA = build_schema(
    SEGMENT_DAY_SCHEMA,
    average_price=DOUBLE,
    average_price_per_m2=DOUBLE,
    average_size=DOUBLE,
    number_list=LONG,
)

# ``run_no`` identifies the job run that wrote the row.
NUMBERED_ANALYSIS_SCHEMA = build_schema(HOUSE_ANALYSIS_SCHEMA, run_no=INT)

ANALYSIS_HISTORY_SCHEMA = build_schema(
    build_schema(run_no=INT), HOUSE_ANALYSIS_SCHEMA, PLACE_NAMES_SCHEMA, sources=STRING
)
