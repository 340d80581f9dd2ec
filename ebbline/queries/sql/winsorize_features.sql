-- uses: clipped_cells
SELECT * EXCLUDE (churn), churn
FROM (SELECT customer_id, window_id, churn, feature, clipped FROM clipped_cells)
PIVOT (max(clipped) FOR feature IN (
    'total_products', 'total_products_buys', 'value_buys', 'products_unique_buys', 'avg_invoice_buy', 'invoices_buy',
    'total_products_return', 'value_return', 'products_unique_return', 'avg_invoice_return', 'invoices_return',
    'total_value_obs', 'total_value_std', 'return_rate', 'return_value_rate', 'recency_days', 'customer_longevity',
    'avg_days_between_purchases', 'month_frecuency'
))
