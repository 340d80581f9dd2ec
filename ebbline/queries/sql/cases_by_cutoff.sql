-- uses: usable_scores
SELECT model_name, period, (score > period / 100)::DOUBLE AS score, outcome
FROM (SELECT *, unnest(range(101))::INT AS period FROM usable_scores)
