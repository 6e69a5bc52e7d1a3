"""Order and sales marts against reference SQL on the dirty sample and sf0.01."""

import pytest

from atelier.plans import sales
from tests.oracle import assert_matches, duck

CASES = [
    ("monthly_sales", sales.run_monthly_sales, sales.MONTHLY_SALES_SQL),
    ("daily_sales", sales.run_daily_sales, sales.DAILY_SALES_SQL),
    ("revenue_by_channel_day", sales.run_revenue_by_channel_day, sales.REVENUE_BY_CHANNEL_DAY_SQL),
    ("order_lines_flat", sales.run_order_lines_flat, sales.ORDER_LINES_FLAT_SQL),
    ("product_demand", sales.run_product_demand, sales.PRODUCT_DEMAND_SQL),
    ("sales_by_attribute", sales.run_sales_by_attribute, sales.SALES_BY_ATTRIBUTE_SQL),
    ("top_customers_by_spend", sales.run_top_customers_by_spend, sales.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("top_orders", sales.run_top_orders, sales.TOP_ORDERS_SQL),
    ("payment_status_summary", sales.run_payment_status_summary, sales.PAYMENT_STATUS_SUMMARY_SQL),
    ("dashboard_kpis", sales.run_dashboard_kpis, sales.DASHBOARD_KPIS_SQL),
    ("monthly_growth", sales.run_monthly_growth, sales.MONTHLY_GROWTH_SQL),
    ("revenue_window_compare", sales.run_revenue_window_compare, sales.REVENUE_WINDOW_COMPARE_SQL),
    ("basket_totals", sales.run_basket_totals, sales.BASKET_TOTALS_SQL),
    ("checkout_batch", sales.run_checkout_batch, sales.CHECKOUT_BATCH_SQL),
    ("stock_after_orders", sales.run_stock_after_orders, sales.STOCK_AFTER_ORDERS_SQL),
    ("recompute_order_totals", sales.run_recompute_order_totals, sales.RECOMPUTE_ORDER_TOTALS_SQL),
    ("orders_from_transactions", sales.run_orders_from_transactions, sales.ORDERS_FROM_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name, run, sql):
    base = f"{data_root}/{folder}"
    assert_matches(run(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)
