"""DuckDB reference SQL for the CSV profiling, ingestion and scoring queries."""

from widescore.queries.inputs_sql import stored_model_probabilities_sql

DELIVERED_CELLS = """
WITH lines AS (
    SELECT file_name, line_no, text,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2])
               FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')] END AS fields
    FROM (SELECT *, rtrim(line_text, chr(13)) AS text FROM csv_lines) WHERE text <> ''),
headers AS (
    SELECT file_name, text AS header, fields AS names
    FROM lines WHERE line_no = 1 AND list_unique(fields) = len(fields)),
later AS (FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1),
cells AS (
    SELECT *, CASE WHEN field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') THEN 'missing'
                   WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 'integer'
                   WHEN regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
                   ELSE 'text' END AS kind
    FROM (SELECT file_name, line_no, text = header AS is_header, unnest(names) AS name, unnest(fields) AS field
          FROM later WHERE len(fields) = len(names)))
"""

SCHEMA_PROFILE = f"""{DELIVERED_CELLS}
SELECT name AS column_name, count(*) FILTER (kind = 'file') AS n_files, count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal > 0 OR n_integer = 0 THEN 'numeric'
            ELSE 'integer' END AS inferred_type
FROM (SELECT name, kind FROM cells WHERE NOT is_header UNION ALL SELECT unnest(names), 'file' FROM headers)
GROUP BY name
"""

CSV_INGEST = f"""{DELIVERED_CELLS},
wanted AS (SELECT [printf('prs_%04d', n) FOR n IN range(128)] AS score_names),
by_name AS (
    SELECT file_name, line_no, map(list(name), list(CASE WHEN kind <> 'missing' THEN field END)) AS cell,
           bool_or(CASE WHEN name = 'id' THEN kind <> 'integer' OR TRY_CAST(field AS BIGINT) IS NULL
                        WHEN kind = 'missing' THEN false
                        WHEN name = 'breast_cancer' THEN kind <> 'integer' OR TRY_CAST(field AS INTEGER) IS NULL
                        ELSE kind = 'text' AND list_contains((FROM wanted), name) END) AS has_bad_value
    FROM cells GROUP BY file_name, line_no),
judged AS (
    SELECT *, (FROM wanted) AS score_names,
           CASE WHEN NOT coalesce(list_contains(names, 'id'), false) THEN 'bad_header'
                WHEN cell IS NULL THEN 'malformed' WHEN has_bad_value THEN 'bad_value' ELSE 'ok' END AS status
    FROM later LEFT JOIN by_name USING (file_name, line_no))
SELECT file_name, line_no, status, TRY_CAST(cell['id'] AS BIGINT) AS id,
       cell['predicted_ancestry'] AS predicted_ancestry,
       TRY_CAST(cell['breast_cancer'] AS INTEGER) AS breast_cancer,
       [TRY_CAST(cell[name] AS DOUBLE) FOR name IN score_names] AS scores
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT file_name, line_no, status FROM judged WHERE status <> 'ok'
"""

SCORE_CSV_DELIVERIES = f"""
WITH readable AS (FROM ({CSV_INGEST}) WHERE status = 'ok' AND starts_with(file_name, 'test_'))
SELECT file_name, line_no, id, probability AS breast_cancer_prob
FROM readable LEFT JOIN ({stored_model_probabilities_sql("readable", "file_name, line_no")}) USING (file_name, line_no)
"""
