"""DuckDB reference SQL for the exact screening queries."""

from widescore.queries.inputs_sql import COMMON_CTES, aucs, ordered_folds_sql
from widescore.queries.preparation_sql import CURRENT_SCORE_VALUES

UNIVARIATE_AUC = f"""{COMMON_CTES}
SELECT feature, feature_idx, auc, coalesce(n_cases, 0) AS n_cases, coalesce(n_controls, 0) AS n_controls
FROM features LEFT JOIN ({aucs("cells", "feature")}) USING (feature)
"""

AUC_THRESHOLD_SELECT = f"""
SELECT threshold, feature, CAST(row_number() OVER (kept ORDER BY feature_idx) - 1 AS INTEGER) AS position, auc,
       CAST(count(*) OVER kept AS INTEGER) AS n_selected
FROM (SELECT *, unnest(CAST([0.5175, 0.52, 0.6] AS DOUBLE[])) AS threshold FROM ({UNIVARIATE_AUC}))
WHERE auc >= threshold
WINDOW kept AS (PARTITION BY threshold)
"""

TOP_K_BY_AUC = f"""
SELECT CAST(row_number() OVER (ORDER BY auc DESC, feature_idx) AS INTEGER) AS rank, feature, auc
FROM ({UNIVARIATE_AUC}) WHERE auc IS NOT NULL QUALIFY rank <= 30
"""

FULL_WIDTH_SCREEN = f"""
WITH used AS (
    SELECT DISTINCT ON (id) * FROM full_panel
    WHERE breast_cancer IN (0, 1) AND predicted_ancestry IS NOT NULL
      AND len(scores) = 5460 AND len([score FOR score IN scores IF isfinite(score)]) = 5460),
levels AS (SELECT list(DISTINCT predicted_ancestry ORDER BY predicted_ancestry)[2:] AS indicated FROM used),
names AS (
    SELECT list_concat([printf('prs_%04d', n) FOR n IN range(5460)],
                       ['predicted_ancestry_' || level FOR level IN indicated]) AS names FROM levels),
cells AS (
    SELECT breast_cancer, generate_subscripts(features, 1) - 1 AS feature_idx, unnest(features) AS value
    FROM (SELECT *, list_concat(scores, [CAST(level = predicted_ancestry AS DOUBLE) FOR level IN indicated]) AS features
          FROM (SELECT *, (FROM levels) AS indicated FROM used)))
SELECT feature, CAST(feature_idx AS INTEGER) AS feature_idx, auc,
       coalesce(auc >= 0.52, false) AS selected, coalesce(auc <= 0.48, false) AS is_inverse
FROM (SELECT unnest(names) AS feature, generate_subscripts(names, 1) - 1 AS feature_idx FROM names)
LEFT JOIN ({aucs("cells", "feature_idx")}) USING (feature_idx)
"""

LONG_FORM_SCREEN = f"""{COMMON_CTES},
labelled AS (FROM ({CURRENT_SCORE_VALUES}) JOIN outcomes USING (id))
SELECT *, coalesce(auc >= 0.5175, false) AS selected FROM ({aucs("labelled", "score_name", "score_value")})
"""

AUC_BY_ANCESTRY = COMMON_CTES + aucs(
    "train_cells SEMI JOIN used USING (id)", "feature, predicted_ancestry"
)

SELECTION_STABILITY = f"""{COMMON_CTES},
outside AS (
    SELECT *, unnest([other FOR other IN range(5) IF other <> fold]) AS left_out
    FROM cells JOIN ({ordered_folds_sql("used")}) USING (id, breast_cancer))
SELECT feature, min(auc) AS auc_min, max(auc) AS auc_max,
       CAST(count(*) FILTER (auc >= 0.5175) AS INTEGER) AS n_folds_selected
FROM ({aucs("outside", "feature, left_out")}) GROUP BY feature
"""
