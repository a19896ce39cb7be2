"""DuckDB reference SQL for scoring with stored models. Fitted models are tested against dense solutions."""

from widescore.queries.inputs_sql import COMMON_CTES, stored_model_probabilities_sql

LISTED_TEST_PEOPLE = """
SELECT id, predicted_ancestry, list(value ORDER BY feature) AS scores FROM test_cells GROUP BY ALL
"""

PREDICT_PROBABILITY = f"""{COMMON_CTES},
people AS ({LISTED_TEST_PEOPLE})
SELECT model_name, id, probability FROM ({stored_model_probabilities_sql("people", "id", models="true")})
"""
