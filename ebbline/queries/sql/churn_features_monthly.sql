-- uses: window_lengths=monthly_window_lengths, churn_features
SELECT * FROM churn_features
