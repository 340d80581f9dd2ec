WITH quartiles AS (
    SELECT country,
           quantile_cont(quantity::DOUBLE, [0.25, 0.75]) AS q,
           quantile_cont(total_price::DOUBLE, [0.25, 0.75]) AS p
    FROM invoice_lines GROUP BY ALL
)
SELECT invoice_no, stock_code, country, quantity, total_price,
       if(quantity IS NULL, NULL,
          least(greatest(quantity::DOUBLE, q[1] - 1.5 * (q[2] - q[1])), q[2] + 1.5 * (q[2] - q[1]))
       ) AS quantity_clipped,
       if(total_price IS NULL, NULL,
          least(greatest(total_price::DOUBLE, p[1] - 1.5 * (p[2] - p[1])), p[2] + 1.5 * (p[2] - p[1]))
       ) AS total_price_clipped
FROM invoice_lines LEFT JOIN quartiles USING (country)
