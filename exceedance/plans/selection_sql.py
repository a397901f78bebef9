"""Reference SQL (DuckDB dialect) for the selection jobs over ``selection_runs``."""

FROZEN_CTE = """
runs AS (SELECT * REPLACE (CASE WHEN isnan(val_auprc) THEN NULL ELSE val_auprc END AS val_auprc,
                           CASE WHEN isnan(val_recall_extreme) THEN NULL ELSE val_recall_extreme END AS val_recall_extreme,
                           CASE WHEN isnan(threshold) THEN NULL ELSE threshold END AS threshold)
         FROM selection_runs),
base AS (
  SELECT study, model_id, any_value(model_family) AS model_family, avg(val_auprc) AS val_auprc_mean,
    avg(val_recall_extreme) AS val_recall_mean, quantile_cont(threshold, 0.5) AS threshold,
    count(DISTINCT seed) AS seeds, any_value(feature_group) AS feature_group, any_value(angular_scaler) AS angular_scaler,
    any_value(reps) AS reps, any_value(feature_map) AS feature_map, any_value(entanglement) AS entanglement,
    any_value(config_id) AS config_id
  FROM runs GROUP BY study, model_id
),
c_mode AS (
  SELECT study, model_id, c FROM (
    SELECT study, model_id, c, row_number() OVER (PARTITION BY study, model_id ORDER BY count(*) DESC, c ASC) AS r
    FROM runs GROUP BY study, model_id, c) WHERE r = 1
),
cw_mode AS (
  SELECT study, model_id, v AS class_weight FROM (
    SELECT study, model_id, coalesce(class_weight, 'none') AS v,
      row_number() OVER (PARTITION BY study, model_id ORDER BY count(*) DESC, coalesce(class_weight, 'none') COLLATE "C" ASC) AS r
    FROM runs GROUP BY study, model_id, coalesce(class_weight, 'none')) WHERE r = 1
),
g_mode AS (
  SELECT study, model_id, v AS gamma FROM (
    SELECT study, model_id, coalesce(gamma, 'none') AS v,
      row_number() OVER (PARTITION BY study, model_id ORDER BY count(*) DESC, coalesce(gamma, 'none') COLLATE "C" ASC) AS r
    FROM runs GROUP BY study, model_id, coalesce(gamma, 'none')) WHERE r = 1
),
frozen AS (
  SELECT b.study, b.model_id, model_family, val_auprc_mean, val_recall_mean, c, class_weight, gamma, threshold, seeds,
    feature_group, angular_scaler, reps, feature_map, entanglement, config_id
  FROM base b JOIN c_mode USING (study, model_id) JOIN cw_mode USING (study, model_id) JOIN g_mode USING (study, model_id)
),
best AS (
  SELECT study, model_family, model_id, val_auprc_mean FROM (
    SELECT *, row_number() OVER (PARTITION BY study, model_family ORDER BY val_auprc_mean DESC NULLS LAST, model_id COLLATE "C") AS r
    FROM (SELECT study, model_family, model_id, val_auprc_mean FROM frozen
          UNION ALL SELECT study, 'all', model_id, val_auprc_mean FROM frozen)) WHERE r = 1
)"""

FREEZE_SELECTION_SQL = "WITH " + FROZEN_CTE + "\nSELECT * FROM frozen"

BEST_PER_GROUP_SQL = "WITH " + FROZEN_CTE + "\nSELECT * FROM best"

ATTACH_FROZEN_PARAMS_SQL = "WITH " + FROZEN_CTE + """,
finalists AS (
  SELECT DISTINCT study, model_id FROM (
    SELECT study, model_id FROM best
    UNION ALL SELECT DISTINCT study, 'logistic_full' FROM frozen
    UNION ALL SELECT DISTINCT study, 'svm_rbf_full' FROM frozen)
)
SELECT f.study, f.model_id, c, class_weight, gamma, threshold, config_id
FROM finalists f JOIN frozen USING (study, model_id)"""

RANK_CONFIGS_SQL = """
WITH per AS (
  SELECT study, config_id,
    avg(CASE WHEN isnan(val_auprc) THEN NULL ELSE val_auprc END) AS ap,
    avg(CASE WHEN isnan(val_recall_extreme) THEN NULL ELSE val_recall_extreme END) AS recall,
    avg(CASE WHEN isnan(kernel_seconds) THEN NULL ELSE kernel_seconds END) AS seconds
  FROM selection_runs WHERE config_id IS NOT NULL GROUP BY study, config_id
)
SELECT study, config_id, ap, recall, seconds,
  CAST(row_number() OVER (PARTITION BY study ORDER BY coalesce(ap, 0) DESC, coalesce(recall, 0) DESC,
       coalesce(seconds, 1e9) ASC, config_id COLLATE "C" ASC) AS INTEGER) AS rank
FROM per"""
