-- uses: clean_transactions
SELECT customer_id, invoice_date, country,
       count(DISTINCT invoice_no) FILTER (invoice_no NOT LIKE 'C%') AS invoices,
       count(DISTINCT invoice_no) FILTER (invoice_no LIKE 'C%') AS invoices_canceled,
       count(DISTINCT stock_code) FILTER (quantity > 0) AS unique_products_buy,
       count(DISTINCT stock_code) FILTER (quantity < 0) AS unique_products_return,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS items_buy,
       coalesce(sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS items_return,
       coalesce(sum(quantity), 0)::BIGINT AS items_net,
       coalesce(sum(total_price) FILTER (total_price > 0), 0)::DECIMAL(28, 4) AS value_buy,
       coalesce(sum(total_price) FILTER (total_price < 0), 0)::DECIMAL(28, 4) AS value_return,
       coalesce(sum(total_price), 0)::DECIMAL(28, 4) AS total_value
FROM clean_transactions
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
