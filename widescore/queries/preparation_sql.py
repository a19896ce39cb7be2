"""DuckDB reference SQL for the data preparation queries."""

from widescore.queries.inputs_sql import COMMON_CTES, aucs, ordered_folds_sql

COHORT_VALIDATION = f"""{COMMON_CTES},
people AS (
    SELECT dataset, id, predicted_ancestry, breast_cancer,
           min(feature) FILTER (value IS NULL OR NOT isfinite(value)) AS bad_score
    FROM (SELECT 'train' AS dataset, * FROM train_cells UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_cells)
    GROUP BY ALL),
copies AS (
    SELECT 'train' AS dataset, id, count(*) AS n_copies FROM cohort_train GROUP BY id
    UNION ALL SELECT 'test', id, count(*) FROM cohort_test GROUP BY id),
judged AS (
    SELECT *, CASE WHEN dataset = 'train' AND coalesce(breast_cancer NOT IN (0, 1), true) THEN 'bad_label'
                   WHEN predicted_ancestry IS NULL THEN 'null_ancestry'
                   WHEN dataset = 'test' AND id NOT IN (SELECT id FROM known_test) THEN 'unseen_ancestry'
                   WHEN bad_score IS NOT NULL THEN 'bad_score' ELSE 'ok' END AS status
    FROM people)
SELECT dataset, id, n_copies, status,
       CASE WHEN status = 'bad_label' THEN 'breast_cancer' WHEN status LIKE '%ancestry' THEN 'predicted_ancestry'
            ELSE bad_score END AS bad_column
FROM judged JOIN copies USING (dataset, id)
"""

FEATURE_LABEL_SPLIT = f"""{COMMON_CTES}
SELECT id, breast_cancer, list(value ORDER BY feature_idx) AS features
FROM cells JOIN features USING (feature) GROUP BY ALL
"""

ONE_HOT_FIT = f"""{COMMON_CTES}
SELECT predicted_ancestry, CAST(row_number() OVER (ORDER BY predicted_ancestry) - 1 AS INTEGER) AS level_idx,
       level_idx = 0 AS is_baseline,
       CASE WHEN level_idx > 0 THEN 'predicted_ancestry_' || predicted_ancestry END AS output_name, n_ids
FROM (SELECT predicted_ancestry, count(*) AS n_ids FROM train WHERE predicted_ancestry IS NOT NULL GROUP BY ALL)
"""

ONE_HOT_APPLY = f"""{COMMON_CTES}
SELECT dataset, id,
       CASE WHEN ancestry IS NULL THEN 'missing' WHEN list_contains(known, ancestry) THEN 'ok'
            ELSE 'unseen' END AS status,
       CASE WHEN status = 'ok' THEN [CAST(level = ancestry AS DOUBLE) FOR level IN known[2:]] END AS indicators
FROM (SELECT *, (SELECT list_sort(list_distinct(list(predicted_ancestry))) FROM train) AS known
      FROM (SELECT 'train' AS dataset, id, predicted_ancestry AS ancestry FROM train
            UNION ALL SELECT 'test', id, predicted_ancestry FROM test))
"""

CURRENT_SCORE_VALUES = """
SELECT id, score_name, score_value FROM score_results WHERE isfinite(score_value)
QUALIFY row_number() OVER (PARTITION BY id, score_name ORDER BY computed_at DESC, score_value DESC) = 1
"""

ATTACH_SCORE_BLOCK = f"""{COMMON_CTES},
blocks AS (
    SELECT id, list(score_name ORDER BY score_name) AS names, list(score_value ORDER BY score_name) AS numbers
    FROM ({CURRENT_SCORE_VALUES}) GROUP BY id)
SELECT id, train.id IS NOT NULL AS in_cohort, breast_cancer,
       coalesce(names, []) AS score_names, coalesce(numbers, []) AS score_values
FROM train FULL JOIN blocks USING (id)
"""

PROJECT_SELECTED = f"""{COMMON_CTES},
marked AS (
    SELECT feature, feature_idx, auc >= 0.5175 AS kept FROM features JOIN ({aucs("cells", "feature")}) USING (feature))
SELECT dataset, id, coalesce(list(value ORDER BY feature_idx) FILTER (kept), []) AS features
FROM (SELECT 'train' AS dataset, id, feature, value FROM cells UNION ALL SELECT 'test', * FROM known_test_cells)
JOIN marked USING (feature)
GROUP BY dataset, id HAVING count(*) FILTER (kept AND NOT coalesce(isfinite(value), false)) = 0
"""

STANDARD_SCALE = f"""{COMMON_CTES},
scaling AS (
    SELECT feature, if(min(value) = max(value), min(value), avg(value)) AS center,
           if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM cells GROUP BY feature)
SELECT id, feature, CASE WHEN isfinite(value) THEN (value - center) / spread END AS z
FROM known_test_cells JOIN scaling USING (feature)
"""

BALANCED_CLASS_WEIGHTS = f"""{COMMON_CTES}
SELECT id, breast_cancer,
       count(*) OVER () / (count(DISTINCT breast_cancer) OVER () * count(*) OVER (PARTITION BY breast_cancer)) AS weight
FROM outcomes
"""

STRATIFIED_KFOLD_ORDERED = COMMON_CTES + ordered_folds_sql("outcomes")
