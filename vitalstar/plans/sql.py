"""SQL surface: the wide view, the leap-year function and the report table functions.

``register_sql(spark, star)`` registers the star tables and the wide view as
temporary views and creates temporary SQL functions, so SQL users get the
same entry points as the DataFrame API:

* ``is_leap_year(year INT) RETURNS BOOLEAN``
* ``consolidated_report(n INT)``, ``report_states(year INT)``,
  ``report_gender(year INT)`` and ``report_education(year INT)`` returning
  the rows of the DataFrame operators of the same names.

The function bodies are plain Spark SQL over the registered views, so
Catalyst plans them like any query (one grouping-sets aggregate for the
consolidated report).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitalstar import model as M
from vitalstar.operators.report import star_view
from vitalstar.sources.tables import Star

VIEW_NAME = "us_births_view"

# Partial aggregates and the exact, half-away-from-zero finishing of the metrics.
_PARTIALS = """
    sum(CAST(births AS BIGINT)) AS sb,
    sum(CAST(mother_average_age * 10 AS BIGINT)) AS sa, count(mother_average_age) AS na,
    min(mother_average_age) AS mina, max(mother_average_age) AS maxa,
    sum(CAST(average_birth_weight * 10 AS BIGINT)) AS sw, count(average_birth_weight) AS nw,
    min(average_birth_weight) AS minw, max(average_birth_weight) AS maxw"""

_METRICS = """
    CAST(sb AS BIGINT) AS births,
    CAST(CASE WHEN na > 0 THEN (CASE WHEN sa < 0 THEN -1 ELSE 1 END)
         * ((2 * abs(sa) + 10 * na) div (20 * na)) END AS INT) AS avg_mother_average_age,
    CAST(round(mina) AS INT) AS min_mother_average_age,
    CAST(round(maxa) AS INT) AS max_mother_average_age,
    CAST(CAST(CASE WHEN nw > 0 THEN (CASE WHEN sw < 0 THEN -1 ELSE 1 END)
         * ((2 * abs(sw) + 10 * nw) div (20 * nw)) END AS DECIMAL(10,0)) * 0.001BD AS DECIMAL(4,3))
        AS avg_average_birth_weight,
    CAST(round(minw) * 0.001BD AS DECIMAL(4,3)) AS min_average_birth_weight,
    CAST(round(maxw) * 0.001BD AS DECIMAL(4,3)) AS max_average_birth_weight"""

_METRIC_DECL = """births BIGINT, avg_mother_average_age INT, min_mother_average_age INT,
    max_mother_average_age INT, avg_average_birth_weight DECIMAL(4,3),
    min_average_birth_weight DECIMAL(4,3), max_average_birth_weight DECIMAL(4,3)"""

IS_LEAP_YEAR_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION is_leap_year(year INT) RETURNS BOOLEAN
RETURN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0
"""

CONSOLIDATED_REPORT_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION consolidated_report(n INT)
RETURNS TABLE (year INT, section INT, position INT, member STRING, {_METRIC_DECL})
RETURN
WITH yrs AS (
    SELECT year FROM star_year
    WHERE year BETWEEN (SELECT min(year) FROM star_year) AND (SELECT min(year) FROM star_year) + CAST(n AS BIGINT) - 1
      AND CASE WHEN n IS NULL OR n < 0 THEN raise_error('Invalid number of years') ELSE true END
),
v AS (
    SELECT * FROM {VIEW_NAME}
    WHERE year BETWEEN (SELECT min(year) FROM star_year) AND (SELECT min(year) FROM star_year) + CAST(n AS BIGINT) - 1
),
g AS (
    SELECT year, state, gender, education_level_code, mother_education_level,
           grouping_id() AS gid, {_PARTIALS}
    FROM v
    GROUP BY GROUPING SETS ((year, state), (year, gender),
                            (year, education_level_code, mother_education_level), (year))
),
s AS (
    SELECT year,
           CASE gid WHEN 7 THEN 1 WHEN 11 THEN 2 WHEN 12 THEN 3 ELSE 4 END AS section,
           CASE gid WHEN 7 THEN state WHEN 11 THEN gender WHEN 12 THEN mother_education_level END AS member,
           CASE gid WHEN 12 THEN education_level_code END AS code,
           sb, sa, na, mina, maxa, sw, nw, minw, maxw
    FROM g
),
kept AS (
    SELECT * FROM s
    WHERE (section = 1 AND sb > {M.STATE_BIRTHS_THRESHOLD}) OR section IN (2, 4)
       OR (section = 3 AND code <> {M.EDUCATION_NOT_STATED})
)
SELECT CAST(year AS INT) AS year, CAST(section AS INT) AS section,
       CAST(row_number() OVER (PARTITION BY year, section
                               ORDER BY member DESC NULLS FIRST, code ASC NULLS FIRST) AS INT) AS position,
       member, {_METRICS}
FROM kept
UNION ALL
SELECT CAST(y.year AS INT), 4, 1, CAST(NULL AS STRING),
       CAST(NULL AS BIGINT), CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS INT),
       CAST(NULL AS DECIMAL(4,3)), CAST(NULL AS DECIMAL(4,3)), CAST(NULL AS DECIMAL(4,3))
FROM yrs y LEFT ANTI JOIN v ON v.year = y.year
UNION ALL
SELECT CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS STRING),
       CAST(NULL AS BIGINT), CAST(NULL AS INT), CAST(NULL AS INT), CAST(NULL AS INT),
       CAST(NULL AS DECIMAL(4,3)), CAST(NULL AS DECIMAL(4,3)), CAST(NULL AS DECIMAL(4,3))
FROM (VALUES (1)) AS guard(x)
WHERE CASE WHEN n IS NULL OR n < 0 THEN raise_error('Invalid number of years') ELSE false END
"""

REPORT_STATES_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION report_states(y INT)
RETURNS TABLE (state STRING, position INT, {_METRIC_DECL})
RETURN
SELECT state, CAST(row_number() OVER (ORDER BY state DESC) AS INT) AS position, {_METRICS}
FROM (SELECT state, {_PARTIALS} FROM {VIEW_NAME} WHERE year = y GROUP BY state
      HAVING sum(births) > {M.STATE_BIRTHS_THRESHOLD}) p
"""

REPORT_GENDER_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION report_gender(y INT)
RETURNS TABLE (gender STRING, gender_label STRING, position INT, {_METRIC_DECL})
RETURN
SELECT gender, CASE WHEN gender = 'F' THEN 'Female' ELSE 'Male' END AS gender_label,
       CAST(row_number() OVER (ORDER BY gender DESC) AS INT) AS position, {_METRICS}
FROM (SELECT gender, {_PARTIALS} FROM {VIEW_NAME} WHERE year = y GROUP BY gender) p
"""

REPORT_EDUCATION_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION report_education(y INT)
RETURNS TABLE (education_level_code INT, mother_education_level STRING, position INT, {_METRIC_DECL})
RETURN
SELECT CAST(education_level_code AS INT) AS education_level_code, mother_education_level,
       CAST(row_number() OVER (ORDER BY mother_education_level DESC, education_level_code) AS INT)
           AS position, {_METRICS}
FROM (SELECT education_level_code, mother_education_level, {_PARTIALS}
      FROM {VIEW_NAME} WHERE year = y AND education_level_code <> {M.EDUCATION_NOT_STATED}
      GROUP BY education_level_code, mother_education_level) p
"""


def register_star(spark: SparkSession, star: Star) -> None:
    """Register the four star tables and the wide view as temporary views."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    star_view(star).createOrReplaceTempView(VIEW_NAME)


def register_leap_year(spark: SparkSession) -> None:
    """Create the SQL function ``is_leap_year(year INT)``."""
    spark.sql(IS_LEAP_YEAR_SQL)


def register_sql(spark: SparkSession, star: Star) -> None:
    """Register the views, ``is_leap_year`` and the four report table functions."""
    register_star(spark, star)
    register_leap_year(spark)
    for stmt in (CONSOLIDATED_REPORT_FUNCTION_SQL, REPORT_STATES_FUNCTION_SQL,
                 REPORT_GENDER_FUNCTION_SQL, REPORT_EDUCATION_FUNCTION_SQL):
        spark.sql(stmt)
