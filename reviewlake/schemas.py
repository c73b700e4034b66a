"""Schemas for the review service's JSON payloads and the input tables."""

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
    TimestampType,
    VariantType,
)

STRING = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
ANY_JSON = VariantType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PRODUCT_REVIEW = struct(
    product=struct(sku=STRING, title=STRING),
    rating=struct(rating=LONG),
    review=STRING,
    created_at=TIMESTAMP,
)

# One service review with any number of product reviews; `url` is its merge key.
REVIEW = struct(
    url=STRING,
    id=STRING,
    merchant=struct(identifier=STRING),
    customer=struct(display_name=STRING),
    service=struct(
        id=STRING,
        rating=struct(rating=LONG, min=LONG, max=LONG),
        created_at=TIMESTAMP,
        moderation_status=STRING,
        feedback_verification_state=STRING,
        helpful_votes=LONG,
    ),
    products=ArrayType(PRODUCT_REVIEW),
    locale=STRING,
    last_updated_date=TIMESTAMP,
)

# One catalog lookup result. `rating` is either a number or {"rating": ..., "count": ...}.
ANSWER = struct(
    sku=STRING, title=STRING, rating=ANY_JSON, average_rating=DOUBLE, review_text=STRING
)

REVIEW_PAGES = struct(
    fetch_id=LONG,
    load_id=LONG,
    listing_id=LONG,
    request_merchant=STRING,
    page=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

REVIEW_DOCS = StructType(
    struct(
        delivery_id=LONG, load_id=LONG, request_merchant=STRING, fetched_at=TIMESTAMP
    ).fields
    + REVIEW.fields
)

RATING_RESPONSES = struct(
    response_id=LONG,
    load_id=LONG,
    request_merchant=STRING,
    request_sku=STRING,
    since_period=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

# Lineage columns: `_source_id` identifies the row's source fetch, delivery or response, and
# `_source_idx` is its position within that source.
ROW_LINEAGE = struct(
    _row_id=STRING,
    _load_id=LONG,
    _source_id=LONG,
    _source_idx=INT,
    request_merchant=STRING,
)

BRONZE_REVIEWS = struct(
    _row_id=STRING,
    _load_id=LONG,
    url=STRING,
    id=STRING,
    merchant__identifier=STRING,
    customer__display_name=STRING,
    service__id=STRING,
    service__rating__rating=LONG,
    service__rating__min=LONG,
    service__rating__max=LONG,
    service__created_at=TIMESTAMP,
    service__moderation_status=STRING,
    service__feedback_verification_state=STRING,
    service__helpful_votes=LONG,
    locale=STRING,
    last_updated_date=TIMESTAMP,
)

BRONZE_PRODUCTS = struct(
    _row_id=STRING,
    _parent_id=STRING,
    _list_idx=INT,
    product__sku=STRING,
    product__title=STRING,
    rating__rating=LONG,
    review=STRING,
    created_at=TIMESTAMP,
)

BRONZE_CATALOG = struct(
    _row_id=STRING,
    _load_id=LONG,
    sku=STRING,
    title=STRING,
    rating=DOUBLE,
    average_rating=DOUBLE,
    review_text=STRING,
)

LOAD_RUNS = struct(
    load_id=LONG,
    started_at=TIMESTAMP,
    write_mode=STRING,
    max_pages=INT,
    include_ratings=BooleanType(),
    period_days=INT,
    since_date=DateType(),
    until_date=DateType(),
)
