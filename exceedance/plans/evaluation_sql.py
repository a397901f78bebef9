"""Reference SQL (DuckDB dialect) for the evaluation jobs over ``predictions``."""

RUN = "station, model, seed, train_size"

DISTINCT_CTE = """
dp AS (SELECT DISTINCT * FROM predictions),
st0 AS (
  SELECT station, model, seed, train_size, score,
         sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END)::DOUBLE AS p,
         sum(CASE WHEN y_true = 0 THEN 1 ELSE 0 END)::DOUBLE AS q
  FROM dp GROUP BY station, model, seed, train_size, score
),
st AS (
  SELECT *, sum(p) OVER w AS tp, sum(q) OVER w AS fp,
         sum(p) OVER (PARTITION BY station, model, seed, train_size) AS n_pos,
         sum(q) OVER (PARTITION BY station, model, seed, train_size) AS n_neg
  FROM st0 WINDOW w AS (PARTITION BY station, model, seed, train_size ORDER BY score DESC
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
conf AS (
  SELECT station, model, seed, train_size,
    count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
    count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
    count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
    count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp
  FROM dp GROUP BY station, model, seed, train_size
),
rank_m AS (
  SELECT station, model, seed, train_size,
    CASE WHEN any_value(n_pos) > 0 THEN sum(p / n_pos * tp / (tp + fp)) END AS ap,
    CASE WHEN any_value(n_pos) > 0 AND any_value(n_neg) > 0 THEN sum(q * (tp - p / 2)) / (any_value(n_pos) * any_value(n_neg)) END AS auroc
  FROM st GROUP BY station, model, seed, train_size
),
bm AS (
  SELECT c.station, c.model, c.seed, c.train_size, tp, fp, fn, tn,
    CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN 2 * tp + fn + fp > 0 THEN 2.0 * tp / (2 * tp + fn + fp) ELSE 0 END AS f1,
    CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5.0 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
    CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
         THEN (tp::DOUBLE * tn - fp::DOUBLE * fn) / sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
    (tp + tn)::DOUBLE / (tp + tn + fp + fn) AS accuracy,
    CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2
         WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS balanced_accuracy,
    fp::DOUBLE / (tp + tn + fp + fn) AS false_alert_rate,
    CASE WHEN tp + fn > 0 THEN fn::DOUBLE / (tp + fn) END AS miss_rate,
    r.ap, r.auroc
  FROM conf c JOIN rank_m r USING (station, model, seed, train_size)
)"""

CONFUSION_MATRIX_SQL = "WITH " + DISTINCT_CTE + "\nSELECT station, model, seed, train_size, tn, fp, fn, tp FROM conf"

BINARY_METRICS_SQL = "WITH " + DISTINCT_CTE + "\nSELECT * FROM bm"

PR_CURVE_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, model, seed, train_size, score, tp::BIGINT AS tp, fp::BIGINT AS fp,
  tp / (tp + fp) AS precision, CASE WHEN n_pos > 0 THEN tp / n_pos END AS recall FROM st"""

ROC_CURVE_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, model, seed, train_size, score,
  CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr, CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr FROM st"""

BEST_THRESHOLD_SQL = "WITH " + DISTINCT_CTE + """,
cand AS (
  SELECT station, model, seed, train_size, score,
    CASE WHEN 5 * tp + 4 * (n_pos - tp) + fp > 0 THEN 5.0 * tp / (5 * tp + 4 * (n_pos - tp) + fp) ELSE 0 END AS f2,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN n_pos > 0 THEN tp / n_pos ELSE 0 END AS recall,
    count(*) OVER (PARTITION BY station, model, seed, train_size) AS candidates,
    row_number() OVER (PARTITION BY station, model, seed, train_size ORDER BY
      CASE WHEN 5 * tp + 4 * (n_pos - tp) + fp > 0 THEN 5.0 * tp / (5 * tp + 4 * (n_pos - tp) + fp) ELSE 0 END DESC, score ASC) AS rn
  FROM st
)
SELECT station, model, seed, train_size, score AS threshold, f2, precision, recall, candidates FROM cand WHERE rn = 1"""

_PROB = "CASE WHEN starts_with(model, 'svm') OR starts_with(model, 'fidelity') THEN 1 / (1 + exp(-score)) ELSE score END"

THRESHOLD_SWEEP_SQL = "WITH " + DISTINCT_CTE + """,
cut AS (SELECT k / 20.0 AS cutoff FROM range(1, 20) t(k)),
pr AS (SELECT station, model, seed, train_size, y_true, """ + _PROB + """ AS prob FROM dp),
cnt AS (
  SELECT station, model, seed, train_size, cutoff,
    count(*) FILTER (WHERE prob >= cutoff AND y_true = 1)::DOUBLE AS tp,
    count(*) FILTER (WHERE prob >= cutoff AND y_true = 0)::DOUBLE AS fp,
    count(*) FILTER (WHERE prob < cutoff AND y_true = 1)::DOUBLE AS fn
  FROM pr, cut GROUP BY station, model, seed, train_size, cutoff
)
SELECT station, model, seed, train_size, cutoff,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fn + fp > 0 THEN 2 * tp / (2 * tp + fn + fp) ELSE 0 END AS f1
FROM cnt"""

SEED_ENSEMBLE_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, model, train_size, timestamp, arg_min(y_true, seed::VARCHAR) AS y_true, avg(score) AS score,
  arg_min(threshold, seed::VARCHAR) AS threshold,
  CAST(avg(score) >= arg_min(threshold, seed::VARCHAR) AS INTEGER) AS y_pred, count(DISTINCT seed) AS seeds
FROM dp GROUP BY station, model, train_size, timestamp"""

SEED_SUMMARY_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, model, train_size,
  avg(ap) AS ap_mean, stddev_samp(ap) AS ap_std, avg(f2) AS f2_mean, stddev_samp(f2) AS f2_std,
  avg(recall) AS recall_mean, stddev_samp(recall) AS recall_std,
  avg(false_alert_rate) AS false_alert_rate_mean, stddev_samp(false_alert_rate) AS false_alert_rate_std,
  count(DISTINCT seed) AS seeds
FROM bm GROUP BY station, model, train_size"""

SIZE_CURVE_SQL = "WITH " + DISTINCT_CTE + """,
s AS (SELECT model, train_size, avg(ap) AS ap_mean, coalesce(stddev_samp(ap), 0) AS ap_std, count(*) AS runs
      FROM bm GROUP BY model, train_size)
SELECT * FROM s WHERE model IN (SELECT model FROM s GROUP BY model HAVING count(*) >= 2)"""

LEADERBOARD_SQL = "WITH " + DISTINCT_CTE + """,
s AS (SELECT station, model, train_size, avg(ap) AS ap_mean FROM bm GROUP BY station, model, train_size),
r AS (SELECT *, row_number() OVER (PARTITION BY station, train_size ORDER BY ap_mean DESC NULLS LAST, model ASC) AS rank,
             max(train_size) OVER (PARTITION BY station) AS mx FROM s)
SELECT station, train_size, model, ap_mean, rank::INTEGER AS rank, rank <= 6 AND train_size = mx AS top FROM r"""

APPLY_THRESHOLD_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, timestamp, model, seed, train_size, score, threshold,
  CAST(score >= threshold AS INTEGER) AS alert, CAST(score >= threshold AS INTEGER) <> y_pred AS mismatch FROM dp"""

SCORE_PROBABILITY_SQL = "WITH " + DISTINCT_CTE + """
SELECT station, timestamp, model, seed, train_size, """ + _PROB + """ AS probability FROM dp"""

PAIRS_CTE = DISTINCT_CTE + """,
pairs AS (
  SELECT a.station, a.train_size, a.seed, a.timestamp, b.y_true, a.score AS score_a, a.y_pred AS pred_a,
         b.score AS score_b, b.y_pred AS pred_b
  FROM dp a JOIN dp b ON a.station = b.station AND a.train_size = b.train_size AND a.seed = b.seed
       AND a.timestamp = b.timestamp
  WHERE a.model = 'fidelity_zz_pca2' AND b.model = 'logistic_full'
),
side AS (
  SELECT station, train_size, seed, 'a' AS side, score_a AS score, pred_a AS pred, y_true FROM pairs
  UNION ALL
  SELECT station, train_size, seed, 'b', score_b, pred_b, y_true FROM pairs
),
sst0 AS (
  SELECT station, train_size, seed, side, score, sum(y_true)::DOUBLE AS p, sum(1 - y_true)::DOUBLE AS q
  FROM side GROUP BY station, train_size, seed, side, score
),
sst AS (
  SELECT *, sum(p) OVER (PARTITION BY station, train_size, seed, side ORDER BY score DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(q) OVER (PARTITION BY station, train_size, seed, side ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(p) OVER (PARTITION BY station, train_size, seed, side) AS n_pos
  FROM sst0
),
sap AS (
  SELECT station, train_size, seed, side, CASE WHEN any_value(n_pos) > 0 THEN sum(p / n_pos * tp / (tp + fp)) END AS ap
  FROM sst GROUP BY station, train_size, seed, side
),
sf2 AS (
  SELECT station, train_size, seed, side,
    CASE WHEN 5 * count(*) FILTER (WHERE y_true = 1 AND pred = 1) + 4 * count(*) FILTER (WHERE y_true = 1 AND pred = 0)
              + count(*) FILTER (WHERE y_true = 0 AND pred = 1) > 0
         THEN 5.0 * count(*) FILTER (WHERE y_true = 1 AND pred = 1)
              / (5 * count(*) FILTER (WHERE y_true = 1 AND pred = 1) + 4 * count(*) FILTER (WHERE y_true = 1 AND pred = 0)
                 + count(*) FILTER (WHERE y_true = 0 AND pred = 1)) ELSE 0 END AS f2
  FROM side GROUP BY station, train_size, seed, side
),
md AS (
  SELECT a.station, a.train_size, a.seed, a.ap - b.ap AS delta_ap, fa.f2 - fb.f2 AS delta_f2
  FROM sap a JOIN sap b ON a.station = b.station AND a.train_size = b.train_size AND a.seed = b.seed AND b.side = 'b'
  JOIN sf2 fa ON fa.station = a.station AND fa.train_size = a.train_size AND fa.seed = a.seed AND fa.side = 'a'
  JOIN sf2 fb ON fb.station = a.station AND fb.train_size = a.train_size AND fb.seed = a.seed AND fb.side = 'b'
  WHERE a.side = 'a'
)"""

PAIR_RUNS_SQL = "WITH " + PAIRS_CTE + "\nSELECT * FROM pairs"

METRIC_DELTA_SQL = "WITH " + PAIRS_CTE + "\nSELECT * FROM md"

SEED_WINS_SQL = "WITH " + PAIRS_CTE + """
SELECT station, train_size, count(*) FILTER (WHERE delta_ap > 0) AS wins, count(*) FILTER (WHERE delta_ap < 0) AS losses,
  count(*) FILTER (WHERE delta_ap = 0) AS ties,
  count(*) FILTER (WHERE delta_ap > 0) > count(*) / 2.0 AS majority
FROM md WHERE delta_ap IS NOT NULL GROUP BY station, train_size"""

BLOCK_RESAMPLE_SQL = "WITH " + PAIRS_CTE + """,
pos AS (SELECT station, train_size, seed, count(*) AS n FROM pairs GROUP BY station, train_size, seed),
blk AS (
  SELECT station, train_size, seed, n, r.replicate, b.blk
  FROM pos, range(0, 1000) r(replicate), LATERAL (SELECT unnest(range(0, CAST(ceil(n / 24.0) AS BIGINT))) AS blk) b
),
starts AS (
  SELECT *, (('0x' || substr(md5(concat_ws(':', 42, 'block', station, train_size, seed, replicate, blk)), 1, 15))::BIGINT
             % (greatest(n - 24, 0) + 1)) AS start,
         least(24, n - blk * 24) AS len
  FROM blk
),
drawn AS (SELECT station, train_size, seed, replicate, unnest(range(start, start + len)) AS position FROM starts)
SELECT station, train_size, seed, replicate::INTEGER AS replicate, position::INTEGER AS position, count(*)::INTEGER AS weight
FROM drawn GROUP BY station, train_size, seed, replicate, position"""
