-- uses: source_lines
SELECT * REPLACE (try_cast(trunc(customer_id) AS BIGINT)::VARCHAR AS customer_id) FROM source_lines
