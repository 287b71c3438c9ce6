"""Declared schemas of the tables the jobs read and write.

Ids are text everywhere, so leading zeros, case and blanks survive every
source; dates are calendar days without a time of day.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ADVERTISER_IDS = StructType([StructField("advertiser_id", StringType())])

PRODUCT_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", DateType()),
    ]
)

# The view log with the time at which each row reached it.
VIEW_ARRIVALS = StructType([StructField("arrived_at", TimestampNTZType()), *PRODUCT_VIEWS.fields])

ADS_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", DateType()),
    ]
)

RECOMMENDATIONS = StructType(
    [
        StructField("date", DateType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("ranking", IntegerType()),
        StructField("model", StringType()),
    ]
)

BEST_PRODUCTS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("model", StringType()),
    ]
)

# One row per publish run.
PUBLISH_AUDIT = StructType(
    [
        StructField("run", IntegerType()),
        StructField("dates_replaced", ArrayType(DateType())),
        StructField("rows_removed", LongType()),
        StructField("rows_added", LongType()),
        StructField("rows_refused", LongType()),
    ]
)

DAILY_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", DateType()),
        StructField("views", LongType()),
    ]
)

TABLES = {
    "advertiser_ids": ADVERTISER_IDS,
    "product_views": PRODUCT_VIEWS,
    "view_arrivals": VIEW_ARRIVALS,
    "ads_views": ADS_VIEWS,
    "recommendations": RECOMMENDATIONS,
    "staged_recommendations": RECOMMENDATIONS,
    "best_products": BEST_PRODUCTS,
}

# Key of a product: catalogs are per advertiser.
PRODUCT_KEY = ["advertiser_id", "product_id"]

# Model labels of the daily snapshot.
MODEL_VIEWS = "top_products"
MODEL_CTR = "top_ctr"

# Model labels of the all-time best-product table.
BEST_MODEL_VIEWS = "top_product"
BEST_MODEL_CTR = "top_CTR"

# Ad event types that count; any other spelling is ignored.
IMPRESSION = "impression"
CLICK = "click"
