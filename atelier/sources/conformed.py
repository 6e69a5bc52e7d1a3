"""Conformed views of the raw feeds shared by every job.

* facts are counted once per business id (the feeds re-send whole rows);
* article ids are canonical everywhere;
* the catalog keeps one row per article: its latest ``last_updated`` delivery.

All of these are hash aggregates with map-side partial aggregation, so a hot
key never funnels its rows through one task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.events import norm_type
from atelier.functions.ids import canonical_article_id


def latest_articles(articles: DataFrame) -> DataFrame:
    """One row per canonical article id, from its latest ``last_updated`` row.

    A row-number window (newest first, raw id as tie-break; rows equal in id and
    last_updated are copies) is planned as a group limit before the shuffle,
    and unlike an aggregate over a struct of every column it lets the scan read
    only the columns a job uses.
    """
    canon = canonical_article_id("article_id")
    w = Window.partitionBy(canon).orderBy(F.col("last_updated").desc_nulls_last(), F.col("article_id"))
    return (articles.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn").withColumn("article_id", canon))


def unique_transactions(transactions: DataFrame, *, drop_null_date: bool = True,
                        canonical: bool = True) -> DataFrame:
    """Sales rows once per transaction_id (re-sent rows are identical copies)."""
    df = transactions
    if drop_null_date:
        df = df.where(F.col("t_dat").isNotNull())
    df = df.dropDuplicates(["transaction_id"])
    if canonical:
        df = df.withColumn("article_id", canonical_article_id("article_id"))
    return df


def unique_events(events: DataFrame, *, canonical: bool = False) -> DataFrame:
    """Click-stream rows once per event_id, with ``etype`` = trimmed lower-cased type."""
    df = events.dropDuplicates(["event_id"]).withColumn("etype", norm_type("event_type"))
    if canonical:
        df = df.withColumn("article_id", canonical_article_id("article_id"))
    return df


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose rating lies in the 1..5 star range."""
    return reviews.where(F.col("rating").between(1, 5))


# ---------------------------------------------------------------- SQL twins
# DuckDB fragments of the same conformed views, used to state independent
# reference SQL for the jobs (each statement stays self-contained).

def canon_sql(col: str) -> str:
    """Canonical article id in SQL: trimmed, left-padded with '0' to 10."""
    return f"CASE WHEN length(trim({col})) < 10 THEN lpad(trim({col}), 10, '0') ELSE trim({col}) END"


LATEST_ARTICLES_SQL = f"""latest_articles AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT * REPLACE ({canon_sql('article_id')} AS article_id),
           row_number() OVER (PARTITION BY {canon_sql('article_id')} ORDER BY last_updated DESC) AS _rn
    FROM articles) WHERE _rn = 1)"""

TX_SQL = f"""tx AS (
  SELECT DISTINCT transaction_id, t_dat, customer_id, {canon_sql('article_id')} AS article_id, price,
         sales_channel_id
  FROM transactions WHERE t_dat IS NOT NULL)"""

TX_ALL_SQL = f"""tx_all AS (
  SELECT DISTINCT transaction_id, t_dat, customer_id, {canon_sql('article_id')} AS article_id, price,
         sales_channel_id
  FROM transactions)"""

EVENTS_SQL = """ev AS (SELECT DISTINCT *, lower(trim(event_type)) AS etype FROM site_events)"""

SHOP_PRICE_SQL = ("CASE WHEN {p} > 0 AND {p} < 100 THEN CAST(greatest(990, round({p} * 1000) * 100 - 10) "
                  "AS DECIMAL(10,2)) ELSE CAST({p} AS DECIMAL(10,2)) END")
