"""Jobs that write tables: the result is what stands in the table, and a rerun replaces it."""

import pytest

from atelier.plans import catalog, conform, customers, datasets, sales, segments, timeseries, vectors

#: Job, the table that holds its result, and the other tables that it writes.
CASES = [
    (catalog.run_conform_articles, "articles", []),
    (catalog.run_derive_categories, "article_categories", ["categories", "articles"]),
    (catalog.run_subset_by_catalog, "transactions", ["articles", "customers"]),
    (conform.run_conform_transactions, "transactions", ["transactions_quarantine"]),
    (customers.run_conform_customers, "customers", []),
    (datasets.run_event_features_dataset, "event_features", []),
    (sales.run_checkout_batch, "baskets", ["orders", "order_items", "stock", "cart"]),
    (sales.run_orders_from_transactions, "orders", ["order_items"]),
    (sales.run_recompute_order_totals, "order_totals", []),
    (segments.run_segmentation_features_full, "segmentation_features", []),
    (timeseries.run_daily_sales_dataset, "daily_sales", []),
    (timeseries.run_sales_profile, "sales_profile", []),
    (vectors.run_product_embeddings, "product_embeddings", []),
]


@pytest.mark.parametrize("run,table,others", CASES, ids=[c[0].__name__ for c in CASES])
def test_rerun_replaces_the_written_tables(spark, odd_dir, tmp_path, run, table, others):
    names = [table, *others]
    run(spark, odd_dir, str(tmp_path))
    first = [spark.read.parquet(f"{tmp_path}/{n}").count() for n in names]
    found = run(spark, odd_dir, str(tmp_path))
    assert first == [spark.read.parquet(f"{tmp_path}/{n}").count() for n in names]
    assert found.count() == first[0] > 0 and set(found.inputFiles()) and all(
        f"/{table}/" in f for f in found.inputFiles())


@pytest.mark.parametrize("run,name", [(catalog.run_article_content_dataset, "article_content"),
                                      (datasets.run_interactions_dataset, "interactions")])
def test_versioned_datasets_keep_earlier_versions(spark, odd_dir, tmp_path, run, name):
    rows = run(spark, odd_dir, str(tmp_path)).count()
    assert run(spark, odd_dir, str(tmp_path)).count() == rows > 0
    assert len(list((tmp_path / name).glob("version=*"))) == 2


def test_segments_come_with_their_model_and_profiles(spark, odd_dir, tmp_path):
    found = segments.run_customer_segmentation(spark, odd_dir, str(tmp_path))
    assert found.count() == found.select("customer_id").distinct().count() > 0
    assert spark.read.parquet(f"{tmp_path}/segment_profiles").count() == found.select("segment").distinct().count()
    assert spark.read.text(f"{tmp_path}/segment_model").count() == 1
