-- uses: observed_days, label_days
SELECT window_id,
       (SELECT max(invoice_date) FROM observed_days o WHERE o.window_id = c.window_id) AS obs_anchor,
       (SELECT max(invoice_date) FROM label_days l WHERE l.window_id = c.window_id) AS label_anchor
FROM calendars c
