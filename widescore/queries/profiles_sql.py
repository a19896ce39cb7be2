"""DuckDB reference SQL for the data profiling queries."""

from widescore.queries.inputs_sql import COMMON_CTES

TABLE_SHAPE = """
SELECT *, CAST(n_columns - 1 + (SELECT greatest(count(DISTINCT predicted_ancestry) - 1, 0) FROM cohort_train)
               AS INTEGER) AS n_columns_encoded
FROM (SELECT 'train' AS dataset, count(*) AS n_rows, count(breast_cancer) AS n_labels,
             (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE cohort_train)) AS n_columns FROM cohort_train
      UNION ALL
      SELECT 'test', count(*), 0, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE cohort_test)) FROM cohort_test)
"""

DISTINCT_ID_COUNT = """
SELECT dataset, count(n) AS n_ids, count(*) FILTER (n > 1) AS n_repeated_ids,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS n_surplus_rows,
       (SELECT count(*) FROM (SELECT id FROM cohort_train INTERSECT SELECT id FROM cohort_test)) AS n_shared_ids
FROM (SELECT 'train' AS dataset, count(*) AS n FROM cohort_train GROUP BY id
      UNION ALL SELECT 'test', count(*) FROM cohort_test GROUP BY id
      UNION ALL VALUES ('train', NULL), ('test', NULL))
GROUP BY dataset
"""

LABEL_DISTRIBUTION = f"""{COMMON_CTES}
SELECT breast_cancer, count(id) AS n_ids, count(id) / (SELECT nullif(count(*), 0) FROM train) AS share,
       coalesce(breast_cancer IN (0, 1), false) AS is_valid
FROM (SELECT id, breast_cancer FROM train UNION ALL VALUES (NULL, 0), (NULL, 1))
GROUP BY breast_cancer
"""

NULL_AUDIT = """
WITH numbers AS (
    SELECT 'train' AS dataset, COLUMNS('^prs_'), CAST(length(predicted_ancestry) AS DOUBLE) AS predicted_ancestry,
           CAST(breast_cancer AS DOUBLE) AS breast_cancer FROM cohort_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, COLUMNS('^prs_'), length(predicted_ancestry) AS predicted_ancestry FROM cohort_test),
cells AS (
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset)))
    UNION ALL SELECT unnest(['train', 'test']), column_name, 0 FROM (DESCRIBE cohort_train) WHERE column_name <> 'id'),
counts AS (
    SELECT dataset, column_name, count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
           count(*) FILTER (isinf(value)) AS n_infinite, n_null + n_nan > 0 AS has_missing
    FROM cells WHERE dataset = 'train' OR column_name <> 'breast_cancer'
    GROUP BY dataset, column_name)
SELECT *, bool_or(has_missing AND column_name <> 'breast_cancer') OVER (PARTITION BY dataset) AS any_feature_missing
FROM counts
"""

FEATURE_DISTRIBUTIONS = f"""{COMMON_CTES}
SELECT feature, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS x FROM train_cells
      UNION ALL SELECT printf('prs_%04d', range), NULL FROM range(128))
GROUP BY feature
"""

SCORE_HISTOGRAMS = f"""{COMMON_CTES}
SELECT *, n_values / sum(n_values) OVER (PARTITION BY feature, breast_cancer) AS share
FROM (SELECT feature, breast_cancer, CAST(least(16, greatest(-17, floor(4 * value))) AS INTEGER) AS bin,
             count(*) AS n_values
      FROM train_cells WHERE breast_cancer IN (0, 1) AND isfinite(value) GROUP BY ALL)
"""

SCORE_MOMENTS_BY_ANCESTRY = f"""{COMMON_CTES}
SELECT feature, predicted_ancestry, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS std
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM train_cells)
WHERE predicted_ancestry IS NOT NULL
GROUP BY ALL
"""
