-- uses: winsorize_features
WITH lines AS (
    SELECT 'raw' AS stage, customer_id IS NULL OR isnan(customer_id) AS no_customer, invoice_date, country, invoice_no
    FROM source_lines
    UNION ALL SELECT 'clean', customer_id IS NULL, invoice_date, country, invoice_no FROM clean_transactions
), days AS (
    SELECT 'grouped' AS stage, * FROM grouped_days UNION ALL SELECT 'daily', * FROM daily_rollup
), findings AS (
    SELECT stage, [if(no_customer, 'customer_present', ''), if(invoice_date IS NULL, 'date_present', ''),
                   if(country IS NULL, 'country_present', ''), if(invoice_no IS NULL, 'invoice_present', '')] AS failed
    FROM lines
    UNION ALL
    SELECT stage, [if(items_net = 0, 'items_net_nonzero', ''), if(total_value = 0, 'total_value_nonzero', '')] FROM days
    UNION ALL
    SELECT 'features', [if(window_id >= 1, '', 'window_from_one'), if(churn IN (0, 1), '', 'label_binary')]
    FROM churn_features
    UNION ALL
    SELECT 'clipped', [if(churn IN (0, 1), '', 'label_binary')] FROM winsorize_features
), checks AS (
    SELECT stage, unnest(['not_empty'] || names) AS check_name
    FROM (VALUES
        ('raw', ['customer_present', 'date_present', 'country_present', 'invoice_present']),
        ('clean', ['customer_present', 'date_present', 'country_present', 'invoice_present']),
        ('grouped', ['items_net_nonzero', 'total_value_nonzero']),
        ('daily', ['items_net_nonzero', 'total_value_nonzero']),
        ('features', ['window_from_one', 'label_binary']),
        ('clipped', ['label_binary', 'same_rows'])
    ) stages(stage, names)
), counted AS (
    SELECT stage, check_name, count(failed) AS row_count,
           CASE check_name
               WHEN 'not_empty' THEN (row_count = 0)::BIGINT
               WHEN 'same_rows' THEN abs(row_count - (SELECT count(*) FROM churn_features))
               ELSE count(*) FILTER (check_name IN failed)
           END AS violations
    FROM checks LEFT JOIN findings USING (stage)
    GROUP BY stage, check_name
)
SELECT *, violations = 0 AS passed FROM counted
