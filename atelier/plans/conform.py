"""Conformed tables written for downstream jobs: the sales fact by month with a
quarantine for undated rows, and the cleaned catalog and customer tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.ids import canonical_article_id
from atelier.plans.catalog import conform_articles
from atelier.plans.customers import conform_customers
from atelier.sources.conformed import TX_SQL
from atelier.sources.files import read_quoted_csv
from atelier.sources.tables import Shop, read_table
from atelier.sources.writers import output_folder, replace_table, stored


def conform_transactions(transactions: DataFrame) -> DataFrame:
    """Dated sales rows once per transaction_id with repaired ids and a month column."""
    tx = transactions.where(F.col("t_dat").isNotNull()).dropDuplicates(["transaction_id"])
    return tx.select("transaction_id", "t_dat", F.trunc("t_dat", "month").alias("month"),
                     F.trim("customer_id").alias("customer_id"),
                     canonical_article_id("article_id").alias("article_id"), "price", "sales_channel_id")


def quarantined_transactions(transactions: DataFrame) -> DataFrame:
    """Rows that cannot be dated, kept aside for repair instead of being dropped silently."""
    return transactions.where(F.col("t_dat").isNull()).dropDuplicates()


def write_conformed_sales(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Read the feed with its declared schema and replace the conformed fact
    (partitioned by month) and the quarantine; a rerun replaces, never appends."""
    raw = read_table(spark, base, "transactions")
    out = out_dir.rstrip("/")
    replace_table(conform_transactions(raw), f"{out}/transactions", ["month"])
    replace_table(quarantined_transactions(raw), f"{out}/transactions_quarantine")
    return {"transactions": f"{out}/transactions", "quarantine": f"{out}/transactions_quarantine"}


def write_conformed_dimensions(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    s = Shop(spark, base)
    out = out_dir.rstrip("/")
    replace_table(conform_articles(s.articles, s.transactions), f"{out}/articles")
    replace_table(conform_customers(s.customers, s.transactions), f"{out}/customers")
    return {"articles": f"{out}/articles", "customers": f"{out}/customers"}


#: The customer feed as it comes: FN is always 1, Active is 1, 0 or another number for unknown.
CUSTOMER_FEED = T.StructType([T.StructField(name, T.StringType()) for name in (
    "customer_id", "FN", "Active", "age", "postal_code", "club_member_status", "fashion_news_frequency")])


def three_valued_flag(value: Column) -> Column:
    """True for 1, false for 0, null for anything else, text that is no number included."""
    number = value.try_cast("double")
    return F.when(number == 1, True).when(number == 0, False)


def import_customers(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read raw customer files, keep the known columns once per customer and replace the
    customer table."""
    raw = read_quoted_csv(spark, path, CUSTOMER_FEED)
    known = raw.select("customer_id", three_valued_flag(F.col("Active")).alias("active"),
                       F.col("age").try_cast("int").alias("age"), "postal_code", "club_member_status", "fashion_news_frequency")
    return stored(known.dropDuplicates(["customer_id"]), "customers", out)


def run_conform_transactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the fact by month and the quarantine; returns the fact."""
    raw = Shop(spark, base).transactions
    fact = write_conformed_sales(spark, base, output_folder(spark, out))["transactions"]
    return spark.read.schema(conform_transactions(raw).schema).parquet(fact).select(*conform_transactions(raw).columns)


CONFORM_TRANSACTIONS_SQL = f"""
WITH {TX_SQL}
SELECT transaction_id, t_dat, CAST(date_trunc('month', t_dat) AS DATE) AS month, trim(customer_id) AS customer_id,
       article_id, price, sales_channel_id FROM tx"""
