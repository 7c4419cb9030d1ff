"""Reference SQL (DuckDB dialect) for the study-store jobs, over views named after the input
tables. Each constant states what the job of the same name returns; the tests compare."""

PREDS = """
p AS (SELECT DISTINCT pred_id, run_id, fold, label, score, prediction FROM oof_predictions)"""

COUNTS = PREDS + """,
c AS (
  SELECT run_id, fold,
    count_if(label = 1 AND prediction = 1) AS tp, count_if(label <> 1 AND prediction = 1) AS fp,
    count_if(label = 1 AND prediction <> 1) AS fn, count_if(label <> 1 AND prediction <> 1) AS tn
  FROM p WHERE prediction IS NOT NULL GROUP BY run_id, fold
)"""

BINARY_METRICS_BY_FOLD_SQL = "WITH " + COUNTS + """,
m AS (
  SELECT *,
    CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS specificity,
    CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn AS mcc_num,
    sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) AS mcc_den
  FROM c
)
SELECT run_id, fold, tp, fp, fn, tn, accuracy, precision, recall, specificity,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  (recall + specificity) / 2 AS balanced_accuracy,
  CASE WHEN mcc_den = 0 THEN 0.0 ELSE mcc_num / mcc_den END AS mcc
FROM m
"""

CONFUSION_MATRIX_SQL = "WITH " + PREDS + """,
runs AS (SELECT DISTINCT run_id FROM p WHERE prediction IS NOT NULL),
cells AS (SELECT run_id, a.actual, b.predicted FROM runs, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted)),
obs AS (
  SELECT run_id, CASE WHEN label = 1 THEN 1 ELSE 0 END AS actual, CASE WHEN prediction = 1 THEN 1 ELSE 0 END AS predicted, count(*) AS n
  FROM p WHERE prediction IS NOT NULL GROUP BY ALL
),
j AS (SELECT cells.*, coalesce(obs.n, 0) AS n FROM cells LEFT JOIN obs USING (run_id, actual, predicted))
SELECT run_id, CAST(actual AS INTEGER) AS actual, CAST(predicted AS INTEGER) AS predicted, CAST(n AS BIGINT) AS n,
  CASE WHEN sum(n) OVER (PARTITION BY run_id, actual) = 0 THEN 0.0 ELSE n / sum(n) OVER (PARTITION BY run_id, actual) END AS share_of_actual
FROM j
"""

PER_CLASS_REPORT_SQL = "WITH " + PREDS + """,
c AS (
  SELECT run_id,
    count_if(label = 1 AND prediction = 1) AS tp, count_if(label <> 1 AND prediction = 1) AS fp,
    count_if(label = 1 AND prediction <> 1) AS fn, count_if(label <> 1 AND prediction <> 1) AS tn
  FROM p WHERE prediction IS NOT NULL GROUP BY run_id
),
k AS (
  SELECT run_id, 1 AS class_label, 'high tip' AS class_name, tp AS a, fp AS b, fn AS d FROM c
  UNION ALL SELECT run_id, 0, 'low tip', tn, fn, fp FROM c
),
m AS (
  SELECT *, CASE WHEN a + b = 0 THEN 0.0 ELSE a / (a + b) END AS precision,
            CASE WHEN a + d = 0 THEN 0.0 ELSE a / (a + d) END AS recall FROM k
)
SELECT run_id, class_label, class_name, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CAST(a + d AS BIGINT) AS support
FROM m
"""

THRESHOLD_SWEEP_SQL = "WITH " + PREDS + """,
t AS (SELECT i / 40 AS threshold FROM range(2, 39) r(i)),
runs AS (SELECT DISTINCT run_id FROM p WHERE score IS NOT NULL),
c AS (
  SELECT runs.run_id, t.threshold,
    (SELECT count(*) FROM p WHERE p.run_id = runs.run_id AND score IS NOT NULL AND score >= t.threshold AND label = 1) AS tp,
    (SELECT count(*) FROM p WHERE p.run_id = runs.run_id AND score IS NOT NULL AND score >= t.threshold AND label <> 1) AS fp,
    (SELECT count(*) FROM p WHERE p.run_id = runs.run_id AND score IS NOT NULL AND score < t.threshold AND label = 1) AS fn,
    (SELECT count(*) FROM p WHERE p.run_id = runs.run_id AND score IS NOT NULL AND score < t.threshold AND label <> 1) AS tn
  FROM runs, t
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
            CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn AS mn,
            sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) AS md
  FROM c
)
SELECT run_id, threshold, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN md = 0 THEN 0.0 ELSE mn / md END AS mcc
FROM m
"""

BEST_THRESHOLD_SQL = "WITH sweep AS (" + THRESHOLD_SWEEP_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT run_id, min(threshold) FILTER (WHERE f1 = best) AS best_threshold, max(best) AS best_f1,
       max(f1) FILTER (WHERE threshold = 0.5) AS f1_at_half
FROM (SELECT *, max(f1) OVER (PARTITION BY run_id) AS best FROM sweep) GROUP BY run_id
"""

TRIVIAL_BASELINE_SQL = "WITH " + PREDS + """
SELECT run_id, avg(label) AS prevalence, greatest(avg(label), 1 - avg(label)) AS accuracy,
       CAST(0.5 AS DOUBLE) AS auc_roc, avg(label) AS auc_pr
FROM p GROUP BY run_id
"""

POINTS = PREDS + """,
s AS (
  SELECT run_id, fold, score, count_if(label = 1) AS n_pos, count_if(label <> 1) AS n_neg
  FROM p WHERE score IS NOT NULL GROUP BY run_id, fold, score
),
cum AS (
  SELECT *, sum(n_pos) OVER w AS cum_tp, sum(n_neg) OVER w AS cum_fp,
         sum(n_pos) OVER g AS P, sum(n_neg) OVER g AS N
  FROM s
  WINDOW w AS (PARTITION BY run_id, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id, fold)
)"""

SCORE_CUMULATIVE_COUNTS_SQL = "WITH " + POINTS + """
SELECT run_id, fold, score, n_pos, n_neg, CAST(cum_tp AS BIGINT) AS cum_tp, CAST(cum_fp AS BIGINT) AS cum_fp FROM cum
"""

AUC_ROC_BY_FOLD_SQL = "WITH " + POINTS + """,
pairs AS (
  SELECT a.run_id, a.fold, sum(a.n_pos * b.n_neg * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.fold = b.fold AND a.score >= b.score
  GROUP BY a.run_id, a.fold
),
tot AS (SELECT run_id, fold, sum(n_pos) AS P, sum(n_neg) AS N FROM s GROUP BY run_id, fold)
SELECT run_id, fold, CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg,
  CASE WHEN P = 0 OR N = 0 THEN NULL ELSE coalesce(wins, 0) / (P * N) END AS auc_roc
FROM tot LEFT JOIN pairs USING (run_id, fold)
"""

AUC_PR_BY_FOLD_SQL = "WITH " + POINTS + """,
pts AS (
  SELECT run_id, fold, score, P, cum_tp / P AS recall, cum_tp / (cum_tp + cum_fp) AS precision FROM cum WHERE P > 0
),
lagged AS (
  SELECT *, coalesce(lag(recall) OVER w, 0) AS r0, coalesce(lag(precision) OVER w, precision) AS p0
  FROM pts WINDOW w AS (PARTITION BY run_id, fold ORDER BY score DESC)
),
tot AS (SELECT DISTINCT run_id, fold, P FROM cum)
SELECT tot.run_id, tot.fold, CASE WHEN tot.P = 0 THEN NULL ELSE area END AS auc_pr
FROM tot LEFT JOIN (
  SELECT run_id, fold, sum((recall - r0) * (precision + p0) / 2) AS area FROM lagged GROUP BY run_id, fold
) a USING (run_id, fold)
"""

PR_POINTS = POINTS + """,
pr AS (
  SELECT run_id, fold, score AS threshold, cum_tp / greatest(P, 1) AS recall,
         cum_tp / greatest(cum_tp + cum_fp, 1) AS precision
  FROM cum
)"""

PR_CURVE_SQL = "WITH " + PR_POINTS + """
SELECT * FROM pr
"""

AVERAGE_PRECISION_SQL = "WITH " + PR_POINTS + """
SELECT run_id, fold, sum((recall - coalesce(r0, 0)) * precision) AS average_precision
FROM (SELECT *, lag(recall) OVER (PARTITION BY run_id, fold ORDER BY threshold DESC) AS r0 FROM pr)
GROUP BY run_id, fold
"""

ROC_CURVE_SQL = "WITH " + POINTS + """
SELECT DISTINCT run_id, fold, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM cum
UNION ALL
SELECT run_id, fold, score, cum_fp / greatest(N, 1), cum_tp / greatest(P, 1) FROM cum
"""

POOLED_POINTS = PREDS + """,
s AS (
  SELECT run_id, score, count_if(label = 1) AS n_pos, count_if(label <> 1) AS n_neg
  FROM p WHERE score IS NOT NULL GROUP BY run_id, score
),
cum AS (
  SELECT *, sum(n_pos) OVER w AS cum_tp, sum(n_neg) OVER w AS cum_fp,
         sum(n_pos) OVER g AS P, sum(n_neg) OVER g AS N
  FROM s
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id)
)"""

GAIN_CURVE_SQL = "WITH " + POOLED_POINTS + """
SELECT run_id, score AS threshold, (cum_tp + cum_fp) / (P + N) AS share_rows, cum_tp / greatest(P, 1) AS share_positives
FROM cum
"""

POOLED_VS_FOLD_AUC_SQL = "WITH " + POOLED_POINTS + """,
pooled AS (
  SELECT run_id, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
                      ELSE sum(n_pos * (N - cum_fp + 0.5 * n_neg)) / (max(P) * max(N)) END AS pooled_auc
  FROM cum GROUP BY run_id
),
fs AS (
  SELECT run_id, fold, score, count_if(label = 1) AS n_pos, count_if(label <> 1) AS n_neg
  FROM p WHERE score IS NOT NULL GROUP BY run_id, fold, score
),
fc AS (
  SELECT *, sum(n_pos) OVER w AS cum_tp, sum(n_neg) OVER w AS cum_fp, sum(n_pos) OVER g AS P, sum(n_neg) OVER g AS N
  FROM fs
  WINDOW w AS (PARTITION BY run_id, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id, fold)
),
per_fold AS (
  SELECT run_id, fold, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
                            ELSE sum(n_pos * (N - cum_fp + 0.5 * n_neg)) / (max(P) * max(N)) END AS auc
  FROM fc GROUP BY run_id, fold
),
mf AS (SELECT run_id, avg(auc) AS mean_fold_auc FROM per_fold GROUP BY run_id)
SELECT run_id, pooled_auc, mean_fold_auc, pooled_auc - mean_fold_auc AS diff FROM pooled LEFT JOIN mf USING (run_id)
"""

CALIBRATION_CURVE_SQL = "WITH " + PREDS + """,
s AS (SELECT run_id, label, score FROM p WHERE score IS NOT NULL),
e AS (SELECT run_id, quantile_cont(score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM s GROUP BY run_id),
b AS (SELECT s.*, len(list_filter(edges, lambda x: x <= score)) AS bin FROM s JOIN e USING (run_id))
SELECT run_id, CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(label) AS positive_rate
FROM b GROUP BY run_id, bin
"""

FOLD_METRICS_FROM_PREDICTIONS_SQL = "WITH roc AS (" + AUC_ROC_BY_FOLD_SQL + "), pr AS (" + AUC_PR_BY_FOLD_SQL + \
    "), hard AS (" + BINARY_METRICS_BY_FOLD_SQL + "), keys AS (SELECT DISTINCT run_id, fold FROM oof_predictions)" + """
SELECT keys.run_id, keys.fold, roc.auc_roc, pr.auc_pr, hard.f1, hard.mcc, hard.balanced_accuracy, hard.precision,
       hard.recall, hard.accuracy
FROM keys LEFT JOIN roc USING (run_id, fold) LEFT JOIN pr USING (run_id, fold) LEFT JOIN hard USING (run_id, fold)
"""

COMPARE_TO_BASELINE_SQL = "WITH fm AS (" + FOLD_METRICS_FROM_PREDICTIONS_SQL + "), base AS (" + TRIVIAL_BASELINE_SQL + ")" + """,
long AS (
  UNPIVOT fm ON auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy
  INTO NAME metric VALUE value
),
agg AS (SELECT run_id, metric, avg(value) AS mean, stddev_samp(value) AS std FROM long GROUP BY run_id, metric),
runs AS (SELECT DISTINCT run_id FROM fm),
metrics AS (SELECT * FROM (VALUES ('auc_roc'), ('auc_pr'), ('f1'), ('mcc'), ('balanced_accuracy'), ('precision'), ('recall'), ('accuracy')) m(metric)),
grid AS (SELECT run_id, metric FROM runs, metrics)
SELECT grid.run_id, grid.metric, agg.mean, agg.std,
  CASE WHEN agg.mean = 0 THEN NULL ELSE 100 * agg.std / agg.mean END AS cv_pct,
  CASE grid.metric WHEN 'auc_roc' THEN agg.mean - base.auc_roc WHEN 'auc_pr' THEN agg.mean - base.auc_pr
                   WHEN 'accuracy' THEN agg.mean - base.accuracy END AS gain
FROM grid LEFT JOIN agg USING (run_id, metric) LEFT JOIN base USING (run_id)
"""

PREDICTION_FOLD_AUDIT_SQL = "WITH " + PREDS + """,
f AS (SELECT run_id, fold, count(*) AS n, avg(label) AS rate FROM p GROUP BY run_id, fold),
r AS (
  SELECT run_id, sum(n) AS rows, count(*) AS folds_present, min(fold) AS lo, max(fold) AS hi,
         min(n) AS min_fold_rows, max(n) AS max_fold_rows, max(rate) - min(rate) AS prevalence_spread
  FROM f GROUP BY run_id
)
SELECT r.run_id, m.k_folds, CAST(rows AS BIGINT) AS rows, folds_present,
  coalesce(folds_present = m.k_folds AND lo = 0 AND hi = m.k_folds - 1, false) AS complete,
  min_fold_rows, max_fold_rows, prevalence_spread
FROM r LEFT JOIN model_runs m USING (run_id)
"""

LOGGED = """
fm AS (SELECT DISTINCT * FROM cv_fold_metrics)"""

FOLD_METRIC_LONG_SQL = "WITH " + LOGGED + """
SELECT run_id, fold, metric, value
FROM (SELECT run_id, fold, auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy, auc_roc_train FROM fm)
UNPIVOT INCLUDE NULLS (value FOR metric IN (auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy, auc_roc_train))
"""

LOGGED_LONG = LOGGED + """,
long AS (
  SELECT run_id, fold, metric, value
  FROM (SELECT run_id, fold, auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy FROM fm)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy))
)"""

T_TABLE = """
tt AS (SELECT * FROM (VALUES (1, 12.706205), (2, 4.302653), (3, 3.182446), (4, 2.776445), (5, 2.570582),
  (6, 2.446912), (7, 2.364624), (8, 2.306004), (9, 2.262157)) t(dof, t))"""

METRIC_SUMMARY_SQL = "WITH " + LOGGED_LONG + "," + T_TABLE + """,
agg AS (
  SELECT run_id, metric, count(value) AS n, avg(value) AS mean,
         CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min, max(value) AS max
  FROM long WHERE value IS NOT NULL GROUP BY run_id, metric
)
SELECT run_id, metric, n, mean, std, min, max,
  CASE WHEN mean = 0 THEN NULL ELSE 100 * std / mean END AS cv_pct,
  mean - t * std / sqrt(n) AS ci_low, mean + t * std / sqrt(n) AS ci_high
FROM agg LEFT JOIN tt ON tt.dof = agg.n - 1
"""

METRIC_FOLD_MATRIX_SQL = "WITH " + LOGGED_LONG + """
SELECT run_id, metric,
""" + ",\n".join(f"  max(value) FILTER (WHERE fold = {i}) AS fold_{i}" for i in range(10)) + """
FROM long GROUP BY run_id, metric
"""

METRIC_BOX_SUMMARY_SQL = "WITH " + LOGGED_LONG + """,
k AS (SELECT long.*, m.model_kind FROM long JOIN model_runs m USING (run_id) WHERE value IS NOT NULL),
q AS (
  SELECT model_kind, metric, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM k GROUP BY model_kind, metric
),
f AS (SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.model_kind, f.metric, f.n, f.q1, f.median, f.q3,
  min(value) FILTER (WHERE value >= lo) AS whisker_low, max(value) FILTER (WHERE value <= hi) AS whisker_high,
  count_if(value < lo OR value > hi) AS n_outliers
FROM f JOIN k USING (model_kind, metric)
GROUP BY f.model_kind, f.metric, f.n, f.q1, f.median, f.q3
"""

OVERFIT_GAP_SQL = "WITH " + LOGGED + """
SELECT run_id, fold, auc_roc, auc_roc_train, auc_roc_train - auc_roc AS gap,
       avg(auc_roc_train - auc_roc) OVER (PARTITION BY run_id) AS mean_gap
FROM fm
"""

BEST_FOLD_SQL = "WITH " + LOGGED + """,
c AS (
  SELECT run_id, fold, auc_pr, auc_roc, auc_roc_train - auc_roc AS gap, auc_pr - abs(auc_roc_train - auc_roc) AS criterion
  FROM fm WHERE auc_pr IS NOT NULL AND auc_roc IS NOT NULL AND auc_roc_train IS NOT NULL
)
SELECT run_id, fold, auc_pr, auc_roc, gap, criterion FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY criterion DESC, fold) AS r FROM c
) WHERE r = 1
"""

RUN_LEADERBOARD_SQL = "WITH " + LOGGED + """,
r AS (
  SELECT run_id, count(DISTINCT fold) AS n_folds, avg(auc_pr) AS mean_auc_pr, avg(auc_roc) AS mean_auc_roc,
         avg(auc_roc_train - auc_roc) AS mean_gap
  FROM fm GROUP BY run_id HAVING count(auc_pr) > 0
)
SELECT r.run_id, row_number() OVER (ORDER BY mean_auc_pr DESC, r.run_id) AS rank, m.model_kind, m.num_trees,
       m.max_depth, m.k_folds, n_folds, mean_auc_pr, mean_auc_roc, mean_gap
FROM r LEFT JOIN model_runs m USING (run_id)
"""

MOST_STABLE_RUNS_SQL = "WITH " + LOGGED + """,
s AS (
  SELECT run_id, count(auc_pr) AS n, avg(auc_pr) AS mean, stddev_samp(auc_pr) AS std
  FROM fm WHERE auc_pr IS NOT NULL GROUP BY run_id
),
c AS (SELECT *, CASE WHEN mean = 0 THEN NULL ELSE 100 * std / mean END AS cv_pct FROM s WHERE n >= 2)
SELECT c.run_id, row_number() OVER (ORDER BY cv_pct, mean DESC, c.run_id) AS rank, m.model_kind, m.num_trees,
       m.max_depth, n, mean, cv_pct
FROM c LEFT JOIN model_runs m USING (run_id) WHERE cv_pct IS NOT NULL
"""

FOLD_TIME_SUMMARY_SQL = "WITH " + LOGGED + """
SELECT fm.run_id, m.model_kind, m.num_trees, count(*) AS n_folds, sum(seconds) AS total_seconds,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM fm LEFT JOIN model_runs m USING (run_id) GROUP BY fm.run_id, m.model_kind, m.num_trees
"""

IMPORTANCES = """
fi AS (SELECT DISTINCT * FROM fold_importances)"""

IMPORTANCE_STABILITY_SQL = "WITH " + IMPORTANCES + """
SELECT run_id, feature, count(*) AS n_folds, avg(importance) AS mean_importance, stddev_samp(importance) AS std_importance
FROM fi GROUP BY run_id, feature
"""

TOP_FEATURES_SQL = "WITH st AS (" + IMPORTANCE_STABILITY_SQL + """)
SELECT run_id, CAST(rank AS INTEGER) AS rank, feature, mean_importance, std_importance FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_importance DESC, feature COLLATE "binary") AS rank FROM st
) WHERE rank <= 12
"""

IMPORTANCE_BY_MODEL_KIND_SQL = "WITH " + IMPORTANCES + """
SELECT m.model_kind, fi.feature, count(*) AS n, count(DISTINCT fi.run_id) AS runs, avg(importance) AS mean_importance,
       stddev_samp(importance) AS std_importance
FROM fi JOIN model_runs m USING (run_id) GROUP BY m.model_kind, fi.feature
"""

SCORE_DENSITY_BY_LABEL_SQL = "WITH " + PREDS + """,
s AS (SELECT run_id, label, score FROM p WHERE score IS NOT NULL),
st AS (
  SELECT run_id, label, count(*) AS n, stddev_samp(score) * pow(count(*), -0.2) AS h, min(score) AS lo, max(score) AS hi
  FROM s GROUP BY run_id, label HAVING count(*) >= 2 AND stddev_samp(score) > 0
),
g AS (SELECT st.*, j, (lo - 3 * h) + j * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x FROM st, range(0, 200) r(j))
SELECT g.run_id, g.label, CAST(g.j AS INTEGER) AS j, g.x,
       sum(exp(-pow(g.x - s.score, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN s ON g.run_id = s.run_id AND g.label = s.label
GROUP BY g.run_id, g.label, g.j, g.x, g.n, g.h
"""

METRIC_DENSITY_BY_KIND_SQL = "WITH " + LOGGED_LONG + """,
k AS (SELECT m.model_kind, long.metric, long.value FROM long JOIN model_runs m USING (run_id) WHERE value IS NOT NULL),
st AS (
  SELECT model_kind, metric, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS lo, max(value) AS hi
  FROM k GROUP BY model_kind, metric HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (SELECT st.*, j, lo + j * (hi - lo) / 199 AS x FROM st, range(0, 200) r(j))
SELECT g.model_kind, g.metric, CAST(g.j AS INTEGER) AS j, g.x,
       sum(exp(-pow(g.x - k.value, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN k ON g.model_kind = k.model_kind AND g.metric = k.metric
GROUP BY g.model_kind, g.metric, g.j, g.x, g.n, g.h
"""

STREAM_PREDICTION_CONFUSION_SQL = "WITH " + COUNTS + """
SELECT run_id, fold, tp, fp, fn, tn FROM c
"""

CALIBRATION_ERROR_SQL = "WITH cal AS (" + CALIBRATION_CURVE_SQL + """)
SELECT run_id, CAST(sum(n) AS BIGINT) AS n, count(*) AS bins,
       sum(n * abs(mean_score - positive_rate)) / sum(n) AS ece, max(abs(mean_score - positive_rate)) AS mce
FROM cal GROUP BY run_id
"""

LIFT_BY_DECILE_SQL = "WITH cal AS (" + CALIBRATION_CURVE_SQL + """),
prev AS (SELECT run_id, avg(label) AS pv FROM (SELECT DISTINCT * FROM oof_predictions) WHERE score IS NOT NULL GROUP BY run_id)
SELECT run_id, CAST(10 - bin AS INTEGER) AS decile, n, positive_rate, CASE WHEN pv > 0 THEN positive_rate / pv END AS lift
FROM cal JOIN prev USING (run_id)
"""

FOLD_SCORE_SHIFT_SQL = "WITH auc AS (" + AUC_ROC_BY_FOLD_SQL + "), means AS (" + """
  SELECT run_id, fold, avg(score) AS score FROM (SELECT DISTINCT * FROM oof_predictions) WHERE score IS NOT NULL GROUP BY run_id, fold
)
SELECT run_id, count(*) AS n_folds, avg(score) AS score_mean, stddev_samp(score) AS score_std, max(score) - min(score) AS score_range,
  avg(auc_roc) AS auc_mean, stddev_samp(auc_roc) AS auc_std, max(auc_roc) - min(auc_roc) AS auc_range
FROM means JOIN auc USING (run_id, fold) GROUP BY run_id
"""

METRICS_BY_SLICE_SQL = """
WITH p AS (SELECT DISTINCT * FROM oof_predictions), r AS (SELECT DISTINCT * FROM scored_rows),
joined AS (SELECT p.run_id, label, score, prediction, stratum, pickup_month, pickup_hour FROM p LEFT JOIN r ON p.run_id = r.run_id AND p.row_ref = r.row_ref),
long AS (
  SELECT run_id, label, score, prediction, 'stratum' AS dimension, stratum AS value FROM joined
  UNION ALL SELECT run_id, label, score, prediction, 'pickup_month', CAST(pickup_month AS VARCHAR) FROM joined
  UNION ALL SELECT run_id, label, score, prediction, 'pickup_hour', CAST(pickup_hour AS VARCHAR) FROM joined
),
ranked AS (
  SELECT run_id, dimension, value, label,
    rank() OVER w + (count(*) OVER (PARTITION BY run_id, dimension, value, score) - 1) / 2.0 AS position
  FROM long WHERE score IS NOT NULL WINDOW w AS (PARTITION BY run_id, dimension, value ORDER BY score)
),
auc AS (
  SELECT run_id, dimension, value, CASE WHEN count_if(label = 1) = 0 OR count_if(label = 0) = 0 THEN NULL ELSE
    (sum(position) FILTER (label = 1) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0) / (count_if(label = 1)::DOUBLE * count_if(label = 0)) END AS auc_roc
  FROM ranked GROUP BY ALL
),
hard AS (
  SELECT run_id, dimension, value, count(*) AS n, avg(label) AS prevalence,
    coalesce(count_if(label = 1 AND prediction = 1) / nullif(count_if(label = 1 AND prediction IS NOT NULL), 0), 0.0) AS recall,
    coalesce(count_if(label = 0 AND prediction = 0) / nullif(count_if(label = 0 AND prediction IS NOT NULL), 0), 0.0) AS specificity
  FROM long GROUP BY ALL
)
SELECT h.run_id, h.dimension, h.value, n, prevalence, recall, specificity, auc_roc
FROM hard h LEFT JOIN auc a ON h.run_id = a.run_id AND h.dimension = a.dimension AND h.value IS NOT DISTINCT FROM a.value
"""

RERUN_SPREAD_SQL = """
WITH m AS (SELECT DISTINCT * FROM cv_fold_metrics),
long AS (UNPIVOT m ON auc_roc, auc_pr, f1, mcc, balanced_accuracy, precision, recall, accuracy INTO NAME metric VALUE value),
runs AS (SELECT run_id, metric, avg(value) AS mean, var_samp(value) AS variance FROM long GROUP BY run_id, metric)
SELECT min(run_id) AS first_run_id, metric, count(*) AS n_runs, avg(mean) AS mean, stddev_samp(mean) AS between_std, sqrt(avg(variance)) AS within_std
FROM runs JOIN model_runs USING (run_id)
GROUP BY metric, model_kind, num_trees, max_depth, k_folds, train_rows, features, params.min_instances_per_node, params.subsampling_rate, params.feature_subset
HAVING count(*) > 1
"""

FIND_INCOMPLETE_FOLDS_SQL = """
WITH runs AS (SELECT DISTINCT run_id, k_folds, artifacts, features FROM model_runs),
kept AS (SELECT DISTINCT run_id, k_folds, unnest(artifacts) AS artifact FROM runs),
expected AS (SELECT run_id, artifact, unnest(range(k_folds))::INTEGER AS fold FROM kept WHERE artifact IN ('predictions', 'metrics', 'importances')),
names AS (SELECT DISTINCT run_id, unnest(features) AS feature FROM runs),
i AS (SELECT DISTINCT * FROM fold_importances),
found AS (
  SELECT run_id, fold, 'predictions' AS artifact, count(*) AS n_rows, count_if(score IS NULL OR prediction IS NULL) AS n_lacking
  FROM (SELECT DISTINCT * FROM oof_predictions) GROUP BY ALL
  UNION ALL
  SELECT run_id, fold, 'metrics', count(*), 9 * count(*) - count(auc_roc) - count(auc_pr) - count(f1) - count(mcc)
    - count(balanced_accuracy) - count(precision) - count(recall) - count(accuracy) - count(auc_roc_train)
  FROM (SELECT DISTINCT * FROM cv_fold_metrics) GROUP BY ALL
  UNION ALL
  SELECT f.run_id, f.fold, 'importances', any_value(f.n), count(n.feature) FILTER (NOT EXISTS (
    SELECT 1 FROM i WHERE i.run_id = f.run_id AND i.fold = f.fold AND i.feature = n.feature))
  FROM (SELECT run_id, fold, count(*) AS n FROM i GROUP BY ALL) f LEFT JOIN names n USING (run_id) GROUP BY f.run_id, f.fold
)
SELECT run_id, artifact, fold, coalesce(n_rows, 0) AS n_rows, n_lacking
FROM expected LEFT JOIN found USING (run_id, artifact, fold)
WHERE n_rows IS NULL OR n_lacking > 0
"""

CHOOSE_COST_THRESHOLD_SQL = """
WITH p AS (SELECT DISTINCT * FROM oof_predictions WHERE score IS NOT NULL),
costs AS (
  SELECT run_id, fold, fn_cost, i / 40.0::DOUBLE AS threshold, count(*) AS n,
    count_if(label <> 1 AND score >= i / 40.0::DOUBLE) + fn_cost * count_if(label = 1 AND score < i / 40.0::DOUBLE) AS cost
  FROM p, range(2, 39) t(i), (VALUES (0.25::DOUBLE), (1.0), (4.0)) c(fn_cost) GROUP BY run_id, fold, fn_cost, i
),
whole AS (SELECT run_id, fn_cost, threshold, sum(n) AS n, sum(cost) AS cost FROM costs GROUP BY ALL),
best AS (SELECT * FROM whole QUALIFY row_number() OVER (PARTITION BY run_id, fn_cost ORDER BY cost, threshold) = 1),
others AS (
  SELECT a.run_id, a.fn_cost, a.fold, a.threshold, any_value(a.cost) AS own, sum(b.cost) AS cost
  FROM costs a JOIN costs b ON a.run_id = b.run_id AND a.fn_cost = b.fn_cost AND a.threshold = b.threshold AND a.fold <> b.fold GROUP BY ALL
),
held_out AS (SELECT * FROM others QUALIFY row_number() OVER (PARTITION BY run_id, fn_cost, fold ORDER BY cost, threshold) = 1)
SELECT b.run_id, b.fn_cost, b.n::BIGINT AS n, b.threshold,
  (SELECT sum(own) FROM held_out h WHERE h.run_id = b.run_id AND h.fn_cost = b.fn_cost) / b.n AS mean_cost, w.cost / b.n AS mean_cost_at_half
FROM best b JOIN whole w ON b.run_id = w.run_id AND b.fn_cost = w.fn_cost AND w.threshold = 0.5
"""
