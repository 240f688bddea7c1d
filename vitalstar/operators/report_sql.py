"""Plain-SQL statements of the report queries, for cross-checking in tests.

Each constant is a standalone DuckDB query over the stored tables registered
as views under their own names (star_births, star_state, star_year,
star_education, birth_feed).  They state what the Spark operators in
``vitalstar.operators.report`` compute, written the obvious way: one
aggregate per section and integer arithmetic for the exact rounding.
"""

# Partial aggregates over rows with births, mother_average_age, average_birth_weight.
_PARTIALS = """
    sum(births)::BIGINT AS sb,
    sum(CAST(mother_average_age * 10 AS BIGINT)) AS sa, count(mother_average_age) AS na,
    min(mother_average_age) AS mina, max(mother_average_age) AS maxa,
    sum(CAST(average_birth_weight * 10 AS BIGINT)) AS sw, count(average_birth_weight) AS nw,
    min(average_birth_weight) AS minw, max(average_birth_weight) AS maxw"""

# The seven metrics from the partials: means rounded half away from zero in integers.
_METRICS = """
    sb::BIGINT AS births,
    (CASE WHEN na > 0 THEN sign(sa) * ((2 * abs(sa) + 10 * na) // (20 * na)) END)::INT
        AS avg_mother_average_age,
    round(mina)::INT AS min_mother_average_age,
    round(maxa)::INT AS max_mother_average_age,
    ((CASE WHEN nw > 0 THEN sign(sw) * ((2 * abs(sw) + 10 * nw) // (20 * nw)) END) * 0.001)::DECIMAL(4,3)
        AS avg_average_birth_weight,
    (round(minw) * 0.001)::DECIMAL(4,3) AS min_average_birth_weight,
    (round(maxw) * 0.001)::DECIMAL(4,3) AS max_average_birth_weight"""

_VIEW = """
    SELECT s.state, s.state_abbreviation, y.year, f.gender, e.mother_education_level,
           e.education_level_code, f.births, f.mother_average_age, f.average_birth_weight
    FROM star_births f
    JOIN star_state s ON f.state_abbreviation = s.state_abbreviation
    JOIN star_year y ON f.year = y.year
    JOIN star_education e ON f.education_level_code = e.education_level_code"""


def _report(n: int, keep_empty_years: bool = True) -> str:
    total_years = "yrs y LEFT JOIN v ON v.year = y.year" if keep_empty_years else "yrs y JOIN v ON v.year = y.year"
    return f"""
WITH bounds AS (SELECT min(year) AS lo, least(min(year) + {n} - 1, max(year)) AS hi FROM star_year),
yrs AS (SELECT y.year FROM star_year y, bounds b WHERE y.year BETWEEN b.lo AND b.hi),
v AS (SELECT * FROM ({_VIEW}) w WHERE w.year IN (SELECT year FROM yrs)),
g AS (
    SELECT year, 1 AS section, state AS member, NULL::INT AS code, {_PARTIALS}
    FROM v GROUP BY year, state HAVING sum(births) > 200000
    UNION ALL
    SELECT year, 2, gender, NULL, {_PARTIALS} FROM v GROUP BY year, gender
    UNION ALL
    SELECT year, 3, mother_education_level, education_level_code, {_PARTIALS}
    FROM v WHERE education_level_code <> -9
    GROUP BY year, education_level_code, mother_education_level
    UNION ALL
    SELECT y.year, 4, NULL, NULL, {_PARTIALS} FROM {total_years} GROUP BY y.year
)
SELECT year::INT AS year, section::INT AS section,
       (row_number() OVER (PARTITION BY year, section ORDER BY member DESC NULLS FIRST, code ASC))::INT
           AS position,
       member, {_METRICS}
FROM g
"""


CONSOLIDATED_REPORT_SQL = _report(3)
CONSOLIDATED_REPORT_ALL_YEARS_SQL = _report(1000000)
REPORT_YEARS_WITH_DATA_SQL = _report(3, keep_empty_years=False)

FEED_CONSOLIDATED_REPORT_SQL = f"""
WITH v AS (SELECT * FROM birth_feed WHERE year IS NOT NULL),
g AS (
    SELECT year, 1 AS section, state AS member, NULL::INT AS code, {_PARTIALS}
    FROM v GROUP BY year, state HAVING sum(births) > 200000
    UNION ALL
    SELECT year, 2, gender, NULL, {_PARTIALS} FROM v GROUP BY year, gender
    UNION ALL
    SELECT year, 3, mother_education_level, education_level_code, {_PARTIALS}
    FROM v WHERE education_level_code IS NOT NULL AND education_level_code <> -9
    GROUP BY year, education_level_code, mother_education_level
    UNION ALL
    SELECT year, 4, NULL, NULL, {_PARTIALS} FROM v GROUP BY year
)
SELECT year::INT AS year, section::INT AS section,
       (row_number() OVER (PARTITION BY year, section ORDER BY member DESC NULLS FIRST, code ASC))::INT
           AS position,
       member, {_METRICS}
FROM g
"""

METRIC_BUNDLE_SQL = f"""
SELECT state_abbreviation, year::INT AS year, {_METRICS}
FROM (SELECT state_abbreviation, year, {_PARTIALS} FROM birth_feed GROUP BY state_abbreviation, year) p
"""

REPORT_YEAR_TOTAL_SQL = f"""
SELECT y.year::INT AS year, {_METRICS}
FROM (SELECT y.year, {_PARTIALS} FROM star_year y LEFT JOIN ({_VIEW}) v ON v.year = y.year GROUP BY y.year) y
"""

# Single-year sections for the earliest stored year.
_FIRST_YEAR = "(SELECT min(year) FROM star_year)"

REPORT_STATES_SQL = f"""
SELECT state, (row_number() OVER (ORDER BY state DESC))::INT AS position, {_METRICS}
FROM (SELECT state, {_PARTIALS} FROM ({_VIEW}) v WHERE year = {_FIRST_YEAR}
      GROUP BY state HAVING sum(births) > 200000) p
"""

REPORT_GENDER_SQL = f"""
SELECT gender, CASE WHEN gender = 'F' THEN 'Female' ELSE 'Male' END AS gender_label,
       (row_number() OVER (ORDER BY gender DESC))::INT AS position, {_METRICS}
FROM (SELECT gender, {_PARTIALS} FROM ({_VIEW}) v WHERE year = {_FIRST_YEAR} GROUP BY gender) p
"""


def _education(order: str) -> str:
    return f"""
SELECT education_level_code::INT AS education_level_code, mother_education_level,
       (row_number() OVER (ORDER BY {order}))::INT AS position, {_METRICS}
FROM (SELECT education_level_code, mother_education_level, {_PARTIALS}
      FROM ({_VIEW}) v WHERE year = {_FIRST_YEAR} AND education_level_code <> -9
      GROUP BY education_level_code, mother_education_level) p
"""


REPORT_EDUCATION_SQL = _education("mother_education_level DESC, education_level_code")
REPORT_EDUCATION_BY_CODE_SQL = _education("education_level_code ASC")

STAR_JOIN_SQL = _VIEW

YEAR_BOUNDS_SQL = "SELECT min(year)::INT AS min_year, max(year)::INT AS max_year FROM star_year"

FIRST_N_YEARS_SQL = """
SELECT year::INT AS year, leap FROM star_year
WHERE year BETWEEN (SELECT min(year) FROM star_year)
               AND (SELECT least(min(year) + 3 - 1, max(year)) FROM star_year)
"""

FILTER_YEAR_RANGE_SQL = """
SELECT year::INT AS year, leap FROM star_year
WHERE year BETWEEN (SELECT min(year) FROM star_year) AND (SELECT max(year) FROM star_year)
"""

YEARS_WITH_DATA_SQL = """
SELECT year::INT AS year, leap FROM star_year WHERE year IN (SELECT year FROM star_births)
"""

HAVING_THRESHOLD_SQL = f"""
SELECT year::INT AS year, state, sum(births)::BIGINT AS births
FROM ({_VIEW}) v GROUP BY year, state HAVING sum(births) > 200000
"""

FIRST_ROW_LABEL_SQL = f"""
SELECT year, state,
       CASE WHEN row_number() OVER (PARTITION BY year ORDER BY state DESC) = 1
            THEN CAST(year AS VARCHAR) ELSE '----' END AS prefix
FROM ({HAVING_THRESHOLD_SQL}) h
"""

DISTINCT_MEMBERS_SQL = f"""
SELECT DISTINCT year::INT AS year, 2 AS section, gender AS member, NULL::INT AS code FROM ({_VIEW}) v
UNION ALL
SELECT DISTINCT year::INT, 3, mother_education_level, education_level_code::INT
FROM ({_VIEW}) v WHERE education_level_code <> -9
"""
