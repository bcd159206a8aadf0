"""The sales table and its dashboard metrics against independent SQL."""

import pytest

from mercato.plans import sales
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_sales_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same(sales.current_sales(spark, root), duck(root), sales.CURRENT_SALES_SQL)


@pytest.mark.parametrize("query,sql", [
    (sales.top_products, sales.TOP_PRODUCTS_SQL),
    (sales.sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    (sales.sales_summary, sales.SALES_SUMMARY_SQL),
    (sales.rolling_stats, sales.ROLLING_STATS_SQL),
])
def test_metrics_match_sql(spark, query, sql):
    root = data_root("sf0.001")
    assert_same(query(spark, root), duck(root), sql)
