"""DuckDB reference SQL for the queries on submitted predictions."""

from widescore.queries.inputs_sql import COMMON_CTES, aucs

LABELLED_PREDICTIONS = f"""{COMMON_CTES},
judged AS (FROM (SELECT DISTINCT * FROM outside_predictions WHERE isfinite(probability)) JOIN outcomes USING (id))
"""

PROBABILITY_RANGE_CHECK = """
SELECT model_name, count(*) AS n_rows, count(*) FILTER (probability IS NULL) AS n_null,
       count(*) FILTER (isnan(probability)) AS n_nan, count(*) FILTER (probability < 0) AS n_below,
       count(*) FILTER (probability > 1 AND NOT isnan(probability)) AS n_above,
       n_null + n_nan + n_below + n_above = 0 AS passed
FROM outside_predictions GROUP BY model_name
"""

BASELINE_AUC = COMMON_CTES + aucs(
    "(SELECT *, avg(breast_cancer) OVER () AS prevalence FROM outcomes)",
    "prevalence",
    "prevalence",
)

ROC_AUC = LABELLED_PREDICTIONS + aucs("judged", "model_name", "probability")

ROC_CURVE = f"""{LABELLED_PREDICTIONS},
steps AS (
    SELECT model_name, probability AS threshold, sum(1 - breast_cancer) AS controls, sum(breast_cancer) AS cases
    FROM judged GROUP BY ALL),
kept AS (
    SELECT model_name, threshold, sum(controls) OVER falling AS fp, sum(cases) OVER falling AS tp FROM steps
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([controls, cases]) OVER falling IS DISTINCT FROM [controls, cases])
SELECT model_name, row_number() OVER (curve ORDER BY threshold DESC) - 1 AS point_no, threshold,
       CAST(fp AS BIGINT) AS false_positives, CAST(tp AS BIGINT) AS true_positives,
       fp / max(fp) OVER curve AS fpr, tp / max(tp) OVER curve AS tpr
FROM (FROM kept UNION ALL SELECT DISTINCT model_name, CAST('infinity' AS DOUBLE), 0, 0 FROM kept)
WINDOW curve AS (PARTITION BY model_name)
QUALIFY max(fp) OVER curve > 0 AND max(tp) OVER curve > 0
"""

CV_SUMMARY = f"""{LABELLED_PREDICTIONS}
SELECT model_name, CAST(count(auc) AS INTEGER) AS n_folds, avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std
FROM ({aucs("judged WHERE fold_no IS NOT NULL", "model_name, fold_no", "probability")})
GROUP BY model_name
"""

SUBMISSION_EXPORT = f"""
SELECT DISTINCT model_name, id, probability AS breast_cancer_prob
FROM outside_predictions JOIN ({PROBABILITY_RANGE_CHECK}) USING (model_name) WHERE passed
"""
