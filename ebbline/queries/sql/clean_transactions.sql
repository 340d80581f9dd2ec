-- uses: canonical_customer_id
SELECT * REPLACE (invoice_date::DATE AS invoice_date)
FROM canonical_customer_id
WHERE customer_id IS NOT NULL AND (description IN ('Manual', 'Discount', 'This is a test product.')) IS NOT TRUE
