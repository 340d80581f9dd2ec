-- uses: encoded_features
SELECT * EXCLUDE (customer_id, month_frecuency, dataset), dataset FROM encoded_features
