"""DuckDB reference SQL for the classifier jobs whose result SQL can state exactly."""

CLASS_WEIGHTS_SQL = """
WITH c AS (
  SELECT study, config_id, seed, target, count(*) AS rows
  FROM encoded_samples WHERE partition = 'train'
  GROUP BY study, config_id, seed, target
)
SELECT study, config_id, seed, target, rows,
       (sum(rows) OVER (PARTITION BY study, config_id, seed))::DOUBLE / (2.0 * rows) AS weight
FROM c
"""

PRIOR_BASELINE_SQL = """
WITH p AS (
  SELECT study, config_id, seed, avg(target::DOUBLE) AS score
  FROM encoded_samples WHERE partition = 'train'
  GROUP BY study, config_id, seed
)
SELECT e.study, e.config_id, e.seed, e.partition, e.position, p.score,
       CASE WHEN p.score > 0.5 THEN 1 ELSE 0 END AS y_pred
FROM encoded_samples e JOIN p USING (study, config_id, seed)
WHERE e.partition IN ('validation', 'test')
"""
