"""DuckDB reference SQL for the final output of the streaming and merge jobs."""

from widescore.queries.fits_sql import LISTED_TEST_PEOPLE
from widescore.queries.inputs_sql import COMMON_CTES, stored_model_probabilities_sql

DISTINCT_ARRIVALS = f"""{COMMON_CTES},
arrivals AS (
    SELECT DISTINCT ON (arrival_id) *,
           coalesce(len(scores) = 128 AND len([score FOR score IN scores IF isfinite(score)]) = 128, false) AS complete
    FROM sample_arrivals),
risks AS ({stored_model_probabilities_sql("arrivals WHERE len(scores) = 128", "arrival_id")})
"""

STREAM_SCORE_ARRIVALS = f"""{DISTINCT_ARRIVALS}
SELECT arrival_id, id, if(probability IS NULL, 'rejected', 'scored') AS status, probability
FROM arrivals LEFT JOIN risks USING (arrival_id)
"""

STREAM_LATEST_RISK = f"""{DISTINCT_ARRIVALS}
SELECT id, arrival_id, timezone('UTC', sampled_at) AS sampled_at, probability
FROM arrivals JOIN risks USING (arrival_id) WHERE probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sampled_at DESC NULLS LAST, arrival_id DESC) = 1
"""

STREAM_DAILY_AUDIT = f"""{DISTINCT_ARRIVALS}
SELECT CAST(timezone('UTC', coalesce(sampled_at, received_at)) AS DATE) AS sample_day, count(*) AS n_arrivals,
       count(*) FILTER (NOT complete) AS n_bad_scores,
       count(*) FILTER (coalesce(predicted_ancestry, '') NOT IN ('AFR', 'AMR', 'EAS', 'EUR')) AS n_bad_ancestry,
       count(*) FILTER (epoch_us(received_at) - epoch_us(sampled_at) > 86400000000) AS n_late
FROM arrivals GROUP BY sample_day
"""

STREAM_SCALER_STATS = f"""{DISTINCT_ARRIVALS},
incoming AS (
    SELECT feature, count(*) AS n_values, avg(value) AS mean, stddev_pop(value) AS std
    FROM (SELECT printf('prs_%04d', generate_subscripts(scores, 1) - 1) AS feature, unnest(scores) AS value
          FROM arrivals WHERE len(scores) = 128)
    WHERE isfinite(value) GROUP BY feature),
learned AS (
    SELECT feature, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM train_cells WHERE isfinite(value) GROUP BY feature)
SELECT incoming.*, (mean - center) / spread AS mean_shift FROM incoming LEFT JOIN learned USING (feature)
"""

COHORT_MERGE = f"""{DISTINCT_ARRIVALS},
winners AS (
    FROM arrivals WHERE complete AND predicted_ancestry IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sampled_at DESC NULLS LAST, arrival_id DESC) = 1)
SELECT id, if(id IN (SELECT id FROM test), 'updated', 'inserted') AS action, arrival_id, predicted_ancestry, scores
FROM winners
UNION ALL
SELECT id, 'kept', NULL, predicted_ancestry, scores FROM ({LISTED_TEST_PEOPLE}) ANTI JOIN winners USING (id)
"""
