"""Plain-SQL statements of the checks, member and profile queries, for cross-checking.

Each constant is a standalone DuckDB query over the stored tables registered
as views under their own names.  They restate, the direct way, what the Spark
operators in ``quality``, ``members`` and ``profile`` compute.
"""

_KEY_NOT_NULL = ("state_abbreviation IS NOT NULL AND year IS NOT NULL "
                 "AND education_level_code IS NOT NULL AND gender IS NOT NULL")

# Per feed row: one boolean per load rule, each batch judged alone against the stored star.
_ROW_RULES = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM birth_feed),
names AS (SELECT batch_id, state_abbreviation, count(DISTINCT state) AS n FROM f
          WHERE state_abbreviation IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
labels AS (SELECT batch_id, education_level_code, count(DISTINCT mother_education_level) AS n FROM f
           WHERE education_level_code IS NOT NULL AND mother_education_level IS NOT NULL GROUP BY ALL),
name_codes AS (SELECT batch_id, state, count(DISTINCT state_abbreviation) AS n FROM f
               WHERE state_abbreviation IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
label_codes AS (SELECT batch_id, mother_education_level, count(DISTINCT education_level_code) AS n FROM f
                WHERE education_level_code IS NOT NULL AND mother_education_level IS NOT NULL GROUP BY ALL),
keys AS (SELECT batch_id, state_abbreviation, year, education_level_code, gender, count(*) AS n
         FROM f WHERE {_KEY_NOT_NULL} GROUP BY ALL),
r AS (
SELECT f.*,
  coalesce(f.year IS NULL OR f.gender IS NULL OR f.education_level_code IS NULL OR f.births IS NULL
    OR f.mother_average_age IS NULL OR f.average_birth_weight IS NULL OR f.state_abbreviation IS NULL
    OR (f.state IS NULL AND f.state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
        AND coalesce(nm.n, 0) = 0)
    OR (f.mother_education_level IS NULL
        AND f.education_level_code NOT IN (SELECT education_level_code FROM star_education)
        AND coalesce(lb.n, 0) = 0), false) AS not_null,
  coalesce(f.gender IS NOT NULL AND f.gender NOT IN ('M', 'F'), false) AS domain,
  coalesce(length(rtrim(f.state, ' ')) > 50, false)
    OR coalesce(length(rtrim(f.state_abbreviation, ' ')) > 2, false)
    OR coalesce(length(rtrim(f.mother_education_level, ' ')) > 255, false) AS length,
  coalesce(k.n > 1 OR EXISTS (SELECT 1 FROM star_births b WHERE b.state_abbreviation = f.state_abbreviation
      AND b.year = f.year AND b.education_level_code = f.education_level_code AND b.gender = f.gender),
      false) AS primary_key,
  coalesce(f.state_abbreviation IS NOT NULL AND f.state IS NOT NULL AND (
      EXISTS (SELECT 1 FROM star_state s WHERE s.state_abbreviation = f.state_abbreviation AND s.state <> f.state)
      OR (f.state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state) AND nm.n > 1)), false)
      AS state_name,
  coalesce(f.education_level_code IS NOT NULL AND f.mother_education_level IS NOT NULL AND (
      EXISTS (SELECT 1 FROM star_education e WHERE e.education_level_code = f.education_level_code
              AND e.mother_education_level <> f.mother_education_level)
      OR (f.education_level_code NOT IN (SELECT education_level_code FROM star_education) AND lb.n > 1)),
      false) AS education_label,
  coalesce(f.state_abbreviation IS NOT NULL AND f.state IS NOT NULL AND (
      EXISTS (SELECT 1 FROM star_state s WHERE s.state = f.state AND s.state_abbreviation <> f.state_abbreviation)
      OR nc.n > 1), false)
  OR coalesce(f.education_level_code IS NOT NULL AND f.mother_education_level IS NOT NULL AND (
      EXISTS (SELECT 1 FROM star_education e WHERE e.mother_education_level = f.mother_education_level
              AND e.education_level_code <> f.education_level_code)
      OR lc.n > 1), false) AS "unique"
FROM f
LEFT JOIN names nm ON nm.batch_id = f.batch_id AND nm.state_abbreviation = f.state_abbreviation
LEFT JOIN labels lb ON lb.batch_id = f.batch_id AND lb.education_level_code = f.education_level_code
LEFT JOIN name_codes nc ON nc.batch_id = f.batch_id AND nc.state = f.state
LEFT JOIN label_codes lc ON lc.batch_id = f.batch_id AND lc.mother_education_level = f.mother_education_level
LEFT JOIN keys k ON k.batch_id = f.batch_id AND k.state_abbreviation = f.state_abbreviation
  AND k.year = f.year AND k.education_level_code = f.education_level_code AND k.gender = f.gender
)"""

_RULE_COUNTS = f"""{_ROW_RULES},
c AS (
  SELECT batch_id, 'not_null' AS rule, sum(not_null::BIGINT) AS violations FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'domain', sum(domain::BIGINT) FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'length', sum(length::BIGINT) FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'primary_key', sum(primary_key::BIGINT) FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'state_name', sum(state_name::BIGINT) FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'education_label', sum(education_label::BIGINT) FROM r GROUP BY batch_id
  UNION ALL SELECT batch_id, 'unique', sum("unique"::BIGINT) FROM r GROUP BY batch_id
)"""

CHECK_BATCH_VIOLATIONS_SQL = f"""{_RULE_COUNTS}
SELECT batch_id, rule, violations::BIGINT AS violations FROM c WHERE violations > 0
"""

QUARANTINE_INVALID_BATCHES_SQL = f"""{_RULE_COUNTS},
bad AS (SELECT batch_id, list_sort(list(DISTINCT rule)) AS rules FROM c WHERE violations > 0 GROUP BY batch_id)
SELECT f.*, bad.rules FROM birth_feed f JOIN bad USING (batch_id)
"""

CHECK_NOT_NULL_SQL = """
WITH f AS (SELECT * FROM birth_feed),
names AS (SELECT batch_id, state_abbreviation FROM f WHERE state IS NOT NULL GROUP BY ALL),
labels AS (SELECT batch_id, education_level_code FROM f WHERE mother_education_level IS NOT NULL GROUP BY ALL),
c AS (
  SELECT batch_id, 'state' AS column_name, count(*) AS rows FROM f
  WHERE state IS NULL AND (state_abbreviation IS NULL OR (
      state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
      AND NOT EXISTS (SELECT 1 FROM names n WHERE n.batch_id = f.batch_id
                      AND n.state_abbreviation = f.state_abbreviation)))
  GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'mother_education_level', count(*) FROM f
  WHERE mother_education_level IS NULL AND (education_level_code IS NULL OR (
      education_level_code NOT IN (SELECT education_level_code FROM star_education)
      AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.batch_id = f.batch_id
                      AND l.education_level_code = f.education_level_code)))
  GROUP BY batch_id
  UNION ALL SELECT batch_id, 'state_abbreviation', count(*) FROM f WHERE state_abbreviation IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'year', count(*) FROM f WHERE year IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'gender', count(*) FROM f WHERE gender IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'education_level_code', count(*) FROM f WHERE education_level_code IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'births', count(*) FROM f WHERE births IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'mother_average_age', count(*) FROM f WHERE mother_average_age IS NULL GROUP BY 1
  UNION ALL SELECT batch_id, 'average_birth_weight', count(*) FROM f WHERE average_birth_weight IS NULL GROUP BY 1
)
SELECT batch_id, column_name, rows::BIGINT AS rows FROM c WHERE rows > 0
"""

CHECK_DOMAIN_SQL = """
SELECT batch_id, gender, count(*)::BIGINT AS rows FROM birth_feed
WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY batch_id, gender
"""

CHECK_PRIMARY_KEY_SQL = f"""
WITH k AS (SELECT batch_id, state_abbreviation, year, education_level_code, gender, count(*) AS rows
           FROM birth_feed WHERE {_KEY_NOT_NULL} GROUP BY ALL),
s AS (SELECT DISTINCT state_abbreviation, year, education_level_code, gender FROM star_births)
SELECT k.batch_id, k.state_abbreviation, k.year::INT AS year, k.education_level_code::INT AS education_level_code,
       k.gender, k.rows::BIGINT AS rows, (s.year IS NOT NULL) AS stored
FROM k LEFT JOIN s USING (state_abbreviation, year, education_level_code, gender)
WHERE k.rows > 1 OR s.year IS NOT NULL
"""

CHECK_UNIQUE_SQL = """
WITH m AS (
  SELECT 'state' AS dimension, state_abbreviation AS code, state AS label FROM star_state
  UNION SELECT 'state', state_abbreviation, state FROM birth_feed
        WHERE state_abbreviation IS NOT NULL AND state IS NOT NULL
  UNION SELECT 'education_level', CAST(education_level_code AS VARCHAR), mother_education_level FROM star_education
  UNION SELECT 'education_level', CAST(education_level_code AS VARCHAR), mother_education_level FROM birth_feed
        WHERE education_level_code IS NOT NULL AND mother_education_level IS NOT NULL
)
SELECT dimension, label, count(DISTINCT code)::INT AS n_keys, list_sort(list(DISTINCT code)) AS keys
FROM m GROUP BY dimension, label HAVING count(DISTINCT code) >= 2
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT state_abbreviation, year::INT AS year, education_level_code::INT AS education_level_code, gender,
       'state' AS dimension
FROM star_births WHERE state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
UNION ALL
SELECT state_abbreviation, year::INT, education_level_code::INT, gender, 'year_data'
FROM star_births WHERE year NOT IN (SELECT year FROM star_year)
UNION ALL
SELECT state_abbreviation, year::INT, education_level_code::INT, gender, 'education_level'
FROM star_births WHERE education_level_code NOT IN (SELECT education_level_code FROM star_education)
"""


def _name_conflicts(code: str, name: str, table: str, previous: str) -> str:
    return f"""
WITH p AS (SELECT {code}, {name}, count(*) AS rows FROM birth_feed
           WHERE {code} IS NOT NULL AND {name} IS NOT NULL GROUP BY ALL),
n AS (SELECT {code}, count(*) AS names FROM p GROUP BY ALL)
SELECT p.{code}, p.{name}, s.{name} AS {previous}, p.rows::BIGINT AS rows
FROM p JOIN n USING ({code}) LEFT JOIN {table} s ON s.{code} = p.{code}
WHERE (s.{code} IS NOT NULL AND s.{name} <> p.{name}) OR (s.{code} IS NULL AND n.names > 1)
"""


CHECK_STATE_NAME_SQL = _name_conflicts("state_abbreviation", "state", "star_state", "previous_state")
CHECK_EDUCATION_LABEL_SQL = _name_conflicts("education_level_code", "mother_education_level",
                                            "star_education", "previous_label")

AUDIT_STORED_STAR_SQL = """
WITH a AS (
  SELECT 'not_null' AS rule, 'star_state' AS table_name,
         count(*) FILTER (WHERE state IS NULL OR state_abbreviation IS NULL) AS violations FROM star_state
  UNION ALL SELECT 'not_null', 'star_year', count(*) FILTER (WHERE year IS NULL OR leap IS NULL) FROM star_year
  UNION ALL SELECT 'not_null', 'star_education',
         count(*) FILTER (WHERE education_level_code IS NULL OR mother_education_level IS NULL) FROM star_education
  UNION ALL SELECT 'not_null', 'star_births', count(*) FILTER (WHERE state_abbreviation IS NULL OR year IS NULL
         OR education_level_code IS NULL OR gender IS NULL OR births IS NULL OR mother_average_age IS NULL
         OR average_birth_weight IS NULL) FROM star_births
  UNION ALL SELECT 'primary_key', 'star_state', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_state GROUP BY state_abbreviation HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'star_year', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_year GROUP BY year HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'star_education', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_education GROUP BY education_level_code HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'star_births', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_births GROUP BY state_abbreviation, year, education_level_code, gender
          HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'star_state', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_state GROUP BY state HAVING count(*) > 1)
  UNION ALL SELECT 'unique', 'star_education', coalesce(sum(n), 0) FROM
         (SELECT count(*) AS n FROM star_education GROUP BY mother_education_level HAVING count(*) > 1)
  UNION ALL SELECT 'domain', 'star_births',
         count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')) FROM star_births
  UNION ALL SELECT 'foreign_key', 'star_births', count(*) FILTER (WHERE
         state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
         OR year NOT IN (SELECT year FROM star_year)
         OR education_level_code NOT IN (SELECT education_level_code FROM star_education)) FROM star_births
)
SELECT rule, table_name, violations::BIGINT AS violations FROM a WHERE violations > 0
"""

LOAD_STATE_DIM_SQL = """
SELECT state_abbreviation, max(state) AS state FROM birth_feed
WHERE state_abbreviation IS NOT NULL AND state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
GROUP BY state_abbreviation
"""

LOAD_YEAR_DIM_SQL = """
SELECT DISTINCT year::INT AS year, (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 AS leap
FROM birth_feed WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM star_year)
"""

LOAD_EDUCATION_DIM_SQL = """
SELECT education_level_code::INT AS education_level_code, max(mother_education_level) AS mother_education_level
FROM birth_feed
WHERE education_level_code IS NOT NULL
  AND education_level_code NOT IN (SELECT education_level_code FROM star_education)
GROUP BY education_level_code
"""

LOAD_FACT_SQL = """
SELECT state_abbreviation, year, education_level_code, gender, births, mother_average_age, average_birth_weight
FROM birth_feed
"""

LOOKUP_EXISTING_SQL = """
SELECT 'state' AS dimension, f.state_abbreviation AS code, f.state AS incoming, s.state AS stored,
       (f.state = s.state) AS matches, count(*)::BIGINT AS rows
FROM birth_feed f JOIN star_state s ON s.state_abbreviation = f.state_abbreviation
GROUP BY f.state_abbreviation, f.state, s.state
UNION ALL
SELECT 'education_level', CAST(f.education_level_code AS VARCHAR), f.mother_education_level,
       e.mother_education_level, (f.mother_education_level = e.mother_education_level), count(*)::BIGINT
FROM birth_feed f JOIN star_education e ON e.education_level_code = f.education_level_code
GROUP BY f.education_level_code, f.mother_education_level, e.mother_education_level
"""

LOOKUP_MISSING_SQL = """
SELECT 'state' AS dimension, state_abbreviation AS code, count(*)::BIGINT AS rows,
       count(DISTINCT batch_id)::BIGINT AS batches
FROM birth_feed WHERE state_abbreviation IS NOT NULL
  AND state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state) GROUP BY state_abbreviation
UNION ALL
SELECT 'year_data', CAST(year AS VARCHAR), count(*), count(DISTINCT batch_id)
FROM birth_feed WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM star_year) GROUP BY year
UNION ALL
SELECT 'education_level', CAST(education_level_code AS VARCHAR), count(*), count(DISTINCT batch_id)
FROM birth_feed WHERE education_level_code IS NOT NULL
  AND education_level_code NOT IN (SELECT education_level_code FROM star_education) GROUP BY education_level_code
"""

LOOKUP_LABEL_SQL = """
SELECT f.education_level_code::INT AS education_level_code, e.mother_education_level
FROM (SELECT DISTINCT education_level_code FROM birth_feed WHERE education_level_code IS NOT NULL) f
LEFT JOIN star_education e USING (education_level_code)
"""

STREAM_NEW_MEMBERS_SQL = """
WITH m AS (
  SELECT 'state' AS dimension, state_abbreviation AS code, arrived_at, batch_id FROM birth_feed
  WHERE state_abbreviation IS NOT NULL AND state_abbreviation NOT IN (SELECT state_abbreviation FROM star_state)
  UNION ALL
  SELECT 'year_data', CAST(year AS VARCHAR), arrived_at, batch_id FROM birth_feed
  WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM star_year)
  UNION ALL
  SELECT 'education_level', CAST(education_level_code AS VARCHAR), arrived_at, batch_id FROM birth_feed
  WHERE education_level_code IS NOT NULL
    AND education_level_code NOT IN (SELECT education_level_code FROM star_education)
),
first AS (SELECT dimension, code, min(arrived_at) AS first_arrived_at FROM m GROUP BY ALL)
SELECT f.dimension, f.code, f.first_arrived_at, min(m.batch_id) AS first_batch_id
FROM first f JOIN m ON m.dimension = f.dimension AND m.code = f.code AND m.arrived_at = f.first_arrived_at
GROUP BY ALL
"""

BATCH_SUMMARY_SQL = f"""
WITH d AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM birth_feed) GROUP BY batch_id),
k AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT batch_id, state_abbreviation, year,
      education_level_code, gender FROM birth_feed WHERE {_KEY_NOT_NULL}) GROUP BY batch_id)
SELECT f.batch_id, min(f.arrived_at) AS arrived_at, count(*)::BIGINT AS rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows, coalesce(any_value(k.n), 0)::BIGINT AS distinct_keys,
       min(f.year)::INT AS min_year, max(f.year)::INT AS max_year, sum(f.births)::BIGINT AS births
FROM birth_feed f JOIN d USING (batch_id) LEFT JOIN k USING (batch_id)
GROUP BY f.batch_id
"""

DUPLICATE_FACT_GROUPS_SQL = f"""
SELECT state_abbreviation, year::INT AS year, education_level_code::INT AS education_level_code, gender,
       count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS rows,
       count(DISTINCT births)::BIGINT AS births_values,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM birth_feed WHERE {_KEY_NOT_NULL}
GROUP BY ALL HAVING count(DISTINCT batch_id) >= 2
"""

YEAR_ARRIVAL_PROFILE_SQL = """
SELECT year::INT AS year, count(DISTINCT batch_id)::BIGINT AS batches, count(*)::BIGINT AS rows,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM birth_feed WHERE year IS NOT NULL GROUP BY year
"""

DECODE_GENDER_SQL = """
SELECT gender, CASE WHEN gender = 'F' THEN 'Female' ELSE 'Male' END AS gender_label, count(*)::BIGINT AS rows
FROM birth_feed GROUP BY gender
"""

LEAP_YEAR_SQL = """
SELECT DISTINCT year::INT AS year, (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 AS leap FROM birth_feed
"""

SQL_LEAP_YEAR_SQL = """
SELECT year::INT AS year, leap, (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 AS is_leap FROM star_year
"""

STAR_CELL_COVERAGE_SQL = """
WITH v AS (
    SELECT y.year, f.state_abbreviation, f.education_level_code, f.gender
    FROM star_births f
    JOIN star_state s ON f.state_abbreviation = s.state_abbreviation
    JOIN star_year y ON f.year = y.year
    JOIN star_education e ON f.education_level_code = e.education_level_code
),
p AS (
    SELECT year, count(DISTINCT state_abbreviation) AS states, count(DISTINCT education_level_code) AS levels,
           count(DISTINCT gender) AS genders,
           count(DISTINCT (state_abbreviation, education_level_code, gender)) AS cells
    FROM v GROUP BY year
)
SELECT y.year::INT AS year, coalesce(p.states, 0)::BIGINT AS states,
       coalesce(p.levels, 0)::BIGINT AS education_levels, coalesce(p.genders, 0)::BIGINT AS genders,
       coalesce(p.cells, 0)::BIGINT AS cells,
       (coalesce(p.states, 0) * coalesce(p.levels, 0) * coalesce(p.genders, 0))::BIGINT AS expected_cells,
       (coalesce(p.states, 0) * coalesce(p.levels, 0) * coalesce(p.genders, 0) - coalesce(p.cells, 0))::BIGINT
           AS missing_cells
FROM star_year y LEFT JOIN p USING (year)
"""
