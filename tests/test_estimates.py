"""Tests comparing sketch-based approximate counts with exact counts."""

from ebbline.queries import reports, sql
from tests.comparing import connect_duckdb


def assert_estimates(actual_rows, expected_rows, exact_columns: int) -> None:
    assert len(actual_rows) == len(expected_rows) > 0
    for actual, expected in zip(sorted(actual_rows), sorted(expected_rows)):
        assert actual[:exact_columns] == expected[:exact_columns]
        for estimate, exact_count in zip(
            actual[exact_columns:], expected[exact_columns:], strict=True
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_active_customers(spark, data_root):
    exact_sql = f"""
        WITH daily AS ({sql.build_statement("daily_rollup")})
        SELECT as_of, count(customer_id), count(DISTINCT customer_id)
        FROM (SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS as_of
              FROM daily)
        LEFT JOIN (FROM daily WHERE items_net > 0) ON invoice_date BETWEEN as_of - 89 AND as_of
        GROUP BY as_of
    """
    rows = reports.approx_active_customers(spark, str(data_root / "sf0.01")).collect()
    assert_estimates(
        rows,
        connect_duckdb(data_root / "sf0.01").execute(exact_sql).fetchall(),
        exact_columns=2,
    )


def test_window_reach(spark, data_root):
    exact_sql = f"""
        WITH observed AS (
            SELECT * FROM ({sql.build_statement("clean_transactions")})
            JOIN ({sql.build_statement("window_calendar")}) ON invoice_date BETWEEN obs_ini AND obs_end
            WHERE country IS NOT NULL
        )
        SELECT window_id, country, count(*), count(DISTINCT customer_id), count(DISTINCT stock_code),
               count(DISTINCT invoice_no),
               (SELECT count(DISTINCT customer_id) FROM observed whole WHERE whole.window_id = observed.window_id)
        FROM observed GROUP BY window_id, country
    """
    rows = reports.approx_window_reach(spark, str(data_root / "sf0.1")).collect()
    assert_estimates(
        rows,
        connect_duckdb(data_root / "sf0.1").execute(exact_sql).fetchall(),
        exact_columns=3,
    )
