"""Written tables: unique ids, once-only effects, replace-on-rerun and versions."""

from pyspark.sql import functions as F

from atelier.plans import conform, sales
from atelier.plans.datasets import interactions_dataset
from atelier.sources.tables import Shop
from atelier.sources.writers import read_latest_version, write_versioned


def test_order_tables_have_unique_ids_and_lines_per_sale(spark, odd_dir, tmp_path):
    s = Shop(spark, odd_dir)
    sales.write_order_tables(s.transactions, str(tmp_path / "orders"))
    orders = spark.read.parquet(str(tmp_path / "orders/orders"))
    lines = spark.read.parquet(str(tmp_path / "orders/order_items"))
    assert orders.count() == orders.select("order_id").distinct().count()
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert lines.count() == s.transactions.where("t_dat IS NOT NULL").select("transaction_id").distinct().count()


def test_checkout_uses_only_accepted_baskets_and_keeps_stock_non_negative(spark, odd_dir, tmp_path):
    s = Shop(spark, odd_dir)
    sales.write_checkout(s.cart, s.articles, str(tmp_path / "co"))
    orders = spark.read.parquet(str(tmp_path / "co/orders"))
    lines = spark.read.parquet(str(tmp_path / "co/order_items"))
    stock = spark.read.parquet(str(tmp_path / "co/stock"))
    carts = spark.read.parquet(str(tmp_path / "co/cart"))
    accepted = sales.checkout_batch(s.cart, s.articles).where("accepted")
    assert orders.count() == accepted.count() == orders.select("order_id").distinct().count()
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert stock.where(F.col("stock") < 0).count() == 0
    assert carts.join(accepted, "customer_id", "left_semi").count() == 0


def test_conformed_sales_rerun_replaces(spark, odd_dir, tmp_path):
    for _ in range(2):
        paths = conform.write_conformed_sales(spark, odd_dir, str(tmp_path / "conf"))
    fact = spark.read.parquet(paths["transactions"])
    assert fact.count() == fact.select("transaction_id").distinct().count()
    assert spark.read.parquet(paths["quarantine"]).where("t_dat IS NOT NULL").count() == 0


def test_newest_version_is_read(spark, odd_dir, tmp_path):
    full = interactions_dataset(Shop(spark, odd_dir).transactions)
    write_versioned(full.limit(5), str(tmp_path / "v"), "20240101T000000000000Z")
    write_versioned(full, str(tmp_path / "v"), "20250101T000000000000Z")
    assert read_latest_version(spark, str(tmp_path / "v")).count() == full.count()
