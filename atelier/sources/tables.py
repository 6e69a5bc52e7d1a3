"""Raw shop tables with explicit schemas.

Tables are stored as one parquet dataset per name under a base folder
(``<base>/<name>.parquet``). Reading with a declared schema keeps type drift
in the feed from silently changing downstream plans, and lets Spark prune
columns and push filters straight into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", I), ("name", S), ("parent_category_id", I)),
    "articles": _schema(
        ("article_id", S), ("product_code", I), ("prod_name", S), ("product_type_name", S),
        ("product_group_name", S), ("graphical_appearance_name", S), ("colour_group_name", S),
        ("department_no", I), ("department_name", S), ("index_name", S), ("index_group_name", S),
        ("section_name", S), ("garment_group_name", S), ("detail_desc", S),
        ("price", T.DecimalType(10, 2)), ("stock", I), ("category_id", I), ("image_path", S),
        ("created_at", TS), ("last_updated", TS), ("sale_discount_pct", I),
        ("sale_starts_at", TS), ("sale_ends_at", TS)),
    "customers": _schema(
        ("customer_id", S), ("age", I), ("postal_code", S), ("club_member_status", S),
        ("fashion_news_frequency", S), ("active", B), ("first_name", S), ("last_name", S),
        ("email", S), ("signup_date", TS), ("gender", S), ("loyalty_score", T.DecimalType(12, 2))),
    "transactions": _schema(
        ("transaction_id", L), ("t_dat", D), ("customer_id", S), ("article_id", S),
        ("price", T.DecimalType(10, 4)), ("sales_channel_id", I)),
    "shop_orders": _schema(
        ("order_id", L), ("customer_id", S), ("order_date", TS),
        ("total_amount", T.DecimalType(12, 2)), ("payment_status", S), ("shipping_address", S)),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("article_id", S), ("quantity", I),
        ("unit_price", T.DecimalType(10, 2)), ("line_total", T.DecimalType(12, 2))),
    "order_returns": _schema(("return_id", L), ("order_id", L), ("customer_id", S), ("returned_at", TS)),
    "site_events": _schema(
        ("event_id", L), ("session_id", S), ("customer_id", S), ("article_id", S),
        ("event_type", S), ("campaign_id", I), ("created_at", TS), ("order_id", L),
        ("received_at", TS)),
    "reviews": _schema(
        ("review_id", L), ("customer_id", S), ("article_id", S), ("rating", T.ShortType()),
        ("review_text", S), ("created_at", TS), ("verified_purchase", B), ("helpful_votes", I),
        ("sentiment_label", S), ("aspect_terms", S), ("language", S), ("review_length", I),
        ("review_source", S)),
    "wishlist": _schema(("wishlist_id", L), ("customer_id", S), ("article_id", S), ("added_at", TS)),
    "cart": _schema(("cart_id", L), ("customer_id", S), ("article_id", S), ("quantity", I),
                    ("added_at", TS)),
    "review_vectors": _schema(("review_id", L), ("article_id", S),
                              ("vector", T.ArrayType(T.FloatType()))),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_optional(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table, or return a typed empty frame when it is absent.

    Optional feeds (wishlist, cart, reviews) are missing in some deployments;
    jobs that use them keep running with zero contributions.
    """
    path = table_path(base, name)
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except Exception as exc:  # the path does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], SCHEMAS[name])
        raise


class Shop:
    """Lazy accessor for the raw tables of one shop data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
