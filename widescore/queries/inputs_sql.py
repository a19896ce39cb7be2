"""Shared DuckDB CTEs and SQL builders for the ``*_sql`` modules.

Those modules define each query's expected result in plain SQL that is not written to scale. Tests compare
each query with its reference SQL. Input tables must be registered as views of the same name.
"""

COMMON_CTES = """
WITH train AS (SELECT DISTINCT ON (id) * FROM cohort_train),
test AS (SELECT DISTINCT ON (id) * FROM cohort_test),
outcomes AS (SELECT id, breast_cancer FROM train WHERE breast_cancer IN (0, 1)),
train_cells AS (FROM train UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^prs_')))),
test_cells AS (FROM test UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^prs_')))),
used AS (
    SELECT id, predicted_ancestry, breast_cancer FROM train_cells
    WHERE breast_cancer IN (0, 1) AND predicted_ancestry IS NOT NULL
    GROUP BY ALL HAVING bool_and(coalesce(isfinite(value), false))),
levels AS (SELECT list(DISTINCT predicted_ancestry ORDER BY predicted_ancestry) AS names FROM used),
features AS (
    SELECT feature, CAST(row_number() OVER (ORDER BY is_indicator, feature) - 1 AS INTEGER) AS feature_idx
    FROM (SELECT printf('prs_%04d', range) AS feature, false AS is_indicator FROM range(128)
          UNION ALL SELECT 'predicted_ancestry_' || unnest(names[2:]), true FROM levels)),
cells AS (
    SELECT id, breast_cancer, feature, value FROM train_cells SEMI JOIN used USING (id)
    UNION ALL
    SELECT id, breast_cancer, 'predicted_ancestry_' || level, CAST(predicted_ancestry = level AS DOUBLE)
    FROM (SELECT *, unnest((SELECT names[2:] FROM levels)) AS level FROM used)),
known_test AS (SELECT id, predicted_ancestry FROM test SEMI JOIN used USING (predicted_ancestry)),
known_test_cells AS (
    SELECT id, feature, value FROM test_cells SEMI JOIN known_test USING (id)
    UNION ALL
    SELECT id, 'predicted_ancestry_' || level, CAST(predicted_ancestry = level AS DOUBLE)
    FROM (SELECT *, unnest((SELECT names[2:] FROM levels)) AS level FROM known_test))
"""


def aucs(relation: str, group_keys: str, value_col: str = "value") -> str:
    """Build SQL for the class counts and AUC of each group in ``relation``, using the rank-sum formula."""
    return f"""
    SELECT {group_keys}, count(*) FILTER (breast_cancer = 1) AS n_cases, count(*) FILTER (breast_cancer = 0) AS n_controls,
           (sum(midrank * breast_cancer) - n_cases * (n_cases + 1) / 2) / nullif(n_cases * n_controls, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY {value_col})
                    + (count(*) OVER (PARTITION BY {group_keys}, {value_col}) - 1) / 2 AS midrank FROM {relation})
    GROUP BY {group_keys}
    """


def ordered_folds_sql(relation: str) -> str:
    """Build SQL for unshuffled stratified folds, sized round-robin and assigned in id order within each class."""
    return f"""
    SELECT unnest(list(id ORDER BY id)) AS id, breast_cancer,
           CAST(unnest(list(dealt ORDER BY dealt)) AS INTEGER) AS fold
    FROM (SELECT *, (row_number() OVER (ORDER BY breast_cancer, id) - 1) % 5 AS dealt FROM {relation})
    GROUP BY breast_cancer
    """


def stored_model_probabilities_sql(
    relation: str, key_cols: str, models: str = "model_name = 'current'"
) -> str:
    """Build SQL for each row's probability under stored models. ``relation`` needs an ancestry and a score list."""
    return f"""
    SELECT {key_cols}, model_name,
           CASE WHEN bool_and(coalesce(isfinite(effect) AND predicted_ancestry IN ('AFR', 'AMR', 'EAS', 'EUR'), false))
                THEN 1 / (1 + exp(-sum(effect))) END AS probability
    FROM (SELECT *, coefficient * (
                     CASE WHEN feature = 'intercept' THEN 1
                          WHEN feature LIKE 'prs%' THEN scores[CAST(feature[5:] AS INTEGER) + 1]
                          ELSE CAST(feature = 'predicted_ancestry_' || predicted_ancestry AS DOUBLE) END
                     - center) / if(spread = 0, 1, spread) AS effect
          FROM (SELECT *, unnest((SELECT list(model_terms) FROM model_terms WHERE {models}), recursive := true)
                FROM {relation}))
    GROUP BY ALL
    """
