SELECT * FROM score_log
WHERE model_name IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score) AND outcome IN (0, 1)
