"""More queries against independent SQL, on the tables with nulls, repeats and repeated keys."""

import pytest

from mercato.plans import assist, commerce, insights, lake, sales
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (sales.sales_by_date, sales.SALES_BY_DATE_SQL),
    (sales.distinct_products, sales.DISTINCT_PRODUCTS_SQL),
    (sales.bottom_products, sales.BOTTOM_PRODUCTS_SQL),
    (sales.low_stock_history, sales.LOW_STOCK_HISTORY_SQL),
    (sales.sales_page, sales.SALES_PAGE_SQL),
    (sales.calendar_features, sales.CALENDAR_FEATURES_SQL),
    (sales.lag_features, sales.LAG_FEATURES_SQL),
    (sales.store_kpis, sales.STORE_KPIS_SQL),
    (commerce.price_orders, commerce.PRICE_ORDERS_SQL),
    (commerce.catalog_categories, commerce.CATALOG_CATEGORIES_SQL),
    (commerce.inventory_status, commerce.INVENTORY_STATUS_SQL),
    (assist.chat_sessions, assist.CHAT_SESSIONS_SQL),
    (assist.similarity_search, assist.SIMILARITY_SEARCH_SQL),
    (insights.list_alerts, insights.LIST_ALERTS_SQL),
    (sales.validate_sales_files, sales.VALIDATE_SALES_FILES_SQL),
    (sales.cleaning_report, sales.CLEANING_REPORT_SQL),
    (lake.load_sales_upload, lake.LOAD_SALES_UPLOAD_SQL),
    (sales.forecast_frame, sales.FORECAST_FRAME_SQL),
    (insights.deviation_rule, insights.DEVIATION_RULE_SQL),
    (insights.clip_forecast, insights.CLIP_FORECAST_SQL),
    (sales.sum_duplicate_sales, sales.SUM_DUPLICATE_SALES_SQL),
    (sales.product_directory, sales.PRODUCT_DIRECTORY_SQL),
    (assist.sales_to_text, assist.SALES_TO_TEXT_SQL),
    (commerce.allocate_stock, commerce.ALLOCATE_STOCK_SQL),
    (commerce.adjust_stock, commerce.ADJUST_STOCK_SQL),
    (assist.chat_history, assist.CHAT_HISTORY_SQL),
    (lake.register_datasets, lake.REGISTER_DATASETS_SQL),
    (commerce.resolve_catalog_columns, commerce.RESOLVE_CATALOG_COLUMNS_SQL),
    (insights.forecast_signals, insights.FORECAST_SIGNALS_SQL),
    (insights.forecast_growth, insights.FORECAST_GROWTH_SQL),
    (insights.forecast_headline, insights.FORECAST_HEADLINE_SQL),
    (sales.upsert_sales, sales.UPSERT_SALES_SQL),
    (assist.route_intents, assist.ROUTE_INTENTS_SQL),
    (sales.clean_sales_rows, sales.CLEAN_SALES_ROWS_SQL),
    (sales.anomaly_features, sales.ANOMALY_FEATURES_SQL),
    (sales.future_calendar, sales.FUTURE_CALENDAR_SQL),
    (lake.run_sales_etl, lake.RUN_SALES_ETL_SQL),
    (lake.derive_unit_economics, lake.DERIVE_UNIT_ECONOMICS_SQL),
    (insights.classify_alerts, insights.CLASSIFY_ALERTS_SQL),
    (insights.alert_signals, insights.ALERT_SIGNALS_SQL),
]


@pytest.fixture(scope="module")
def odd_root():
    return data_root("odd")


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, odd_root, query, sql):
    assert_same(query(spark, odd_root), duck(odd_root), sql)
