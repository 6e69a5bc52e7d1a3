"""Catalog marts against reference SQL."""

import pytest

from atelier.plans import catalog
from tests.oracle import assert_matches, duck

CASES = [
    ("product_performance", catalog.run_product_performance, catalog.PRODUCT_PERFORMANCE_SQL),
    ("category_sales", catalog.run_category_sales, catalog.CATEGORY_SALES_SQL),
    ("article_inventory", catalog.run_article_inventory, catalog.ARTICLE_INVENTORY_SQL),
    ("section_labels", catalog.run_section_labels, catalog.SECTION_LABELS_SQL),
    ("section_counts", catalog.run_section_counts, catalog.SECTION_COUNTS_SQL),
    ("category_tree", catalog.run_category_tree, catalog.CATEGORY_TREE_SQL),
    ("category_ancestry", catalog.run_category_ancestry, catalog.CATEGORY_ANCESTRY_SQL),
    ("product_rollup", catalog.run_product_rollup, catalog.PRODUCT_ROLLUP_SQL),
    ("catalog_health", catalog.run_catalog_health, catalog.CATALOG_HEALTH_SQL),
    ("top_selling_styles", catalog.run_top_selling_styles, catalog.TOP_SELLING_STYLES_SQL),
    ("article_search", catalog.run_article_search, catalog.ARTICLE_SEARCH_SQL),
    ("filter_options", catalog.run_filter_options, catalog.FILTER_OPTIONS_SQL),
    ("conform_articles", catalog.run_conform_articles, catalog.CONFORM_ARTICLES_SQL),
    ("derive_categories", catalog.run_derive_categories, catalog.DERIVE_CATEGORIES_SQL),
    ("subset_by_catalog", catalog.run_subset_by_catalog, catalog.SUBSET_BY_CATALOG_SQL),
    ("article_content_dataset", catalog.run_article_content_dataset, catalog.ARTICLE_CONTENT_DATASET_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)
