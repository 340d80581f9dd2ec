-- uses: buyer_measures
SELECT customer_id, window_id, total_products, total_products_buys, value_buys::DOUBLE AS value_buys,
       products_unique_buys, avg_invoice_buy, invoices_buy, total_products_return,
       value_return::DOUBLE AS value_return, products_unique_return, avg_invoice_return, invoices_return,
       total_value_obs::DOUBLE AS total_value_obs, total_value_std, return_rate, return_value_rate, recency_days,
       customer_longevity, avg_days_between_purchases, month_frecuency, churn
FROM buyer_measures
