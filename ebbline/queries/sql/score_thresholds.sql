-- uses: usable_scores
SELECT *,
       (sum(positives) OVER down)::BIGINT AS true_positives,
       (sum(negatives) OVER down)::BIGINT AS false_positives,
       nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS all_positives,
       nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS all_negatives,
       row_number() OVER down > 1
           AND (lead([positives, negatives]) OVER down = [positives, negatives]) IS TRUE AS redundant
FROM (SELECT model_name, score AS threshold, sum(outcome) AS positives, sum(1 - outcome) AS negatives
      FROM usable_scores GROUP BY ALL)
WINDOW down AS (PARTITION BY model_name ORDER BY threshold DESC)
