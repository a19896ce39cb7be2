"""DuckDB reference SQL for the correlation query. Components are tested against dense linear algebra."""

from widescore.queries.inputs_sql import COMMON_CTES

FEATURE_CORRELATION = f"""{COMMON_CTES},
centred AS (
    SELECT feature, CASE WHEN min(value) < max(value) THEN list(deviation ORDER BY id) END AS deviations
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY feature) AS deviation FROM cells) GROUP BY feature),
vectors AS (FROM features LEFT JOIN centred USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, list_cosine_similarity(a.deviations, b.deviations) AS correlation
FROM vectors a JOIN vectors b ON a.feature_idx < b.feature_idx
"""
