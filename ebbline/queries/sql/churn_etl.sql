-- uses: winsorize_features, data_period
SELECT *, (SELECT 'data_' || data_start || '_' || data_end || '.parquet' FROM data_period) AS dataset
FROM winsorize_features
