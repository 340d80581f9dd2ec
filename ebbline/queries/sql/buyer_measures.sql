-- uses: purchase_timing
WITH totals AS (
    SELECT customer_id, window_id,
           sum(items_net)::BIGINT AS total_products,
           sum(items_buy)::BIGINT AS total_products_buys,
           sum(value_buy) AS value_buys,
           count(DISTINCT unique_products_buy) AS products_unique_buys,
           sum(invoices)::BIGINT AS invoices_buy,
           count(DISTINCT items_return) AS total_products_return,
           sum(value_return) AS value_return,
           count(DISTINCT unique_products_return) AS products_unique_return,
           sum(invoices_canceled)::BIGINT AS invoices_return,
           stddev_pop(total_value::DOUBLE) AS total_value_std
    FROM observed_days GROUP BY ALL
), months AS (
    SELECT customer_id, window_id, month(invoice_date)::INT AS month_frecuency
    FROM observed_days
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, window_id ORDER BY count(*) DESC, month_frecuency) = 1
)
SELECT *,
       coalesce(value_buys::DOUBLE / nullif(invoices_buy, 0), 0) AS avg_invoice_buy,
       coalesce(value_return::DOUBLE / nullif(invoices_return, 0), 0) AS avg_invoice_return,
       total_products_return / total_products_buys AS return_rate,
       value_return::DOUBLE / nullif(value_buys, 0)::DOUBLE AS return_value_rate
FROM totals
JOIN months USING (customer_id, window_id)
JOIN purchase_timing USING (customer_id, window_id)
JOIN churn_labels USING (customer_id, window_id)
JOIN window_anchor_join USING (window_id)
