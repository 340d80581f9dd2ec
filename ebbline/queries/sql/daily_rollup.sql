-- uses: grouped_days
SELECT * FROM grouped_days WHERE items_net <> 0 AND total_value <> 0
