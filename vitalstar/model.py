"""Schemas and constants of the births star model.

The model has three dimensions (areas, years, education levels), one fact table
keyed by area code, year, education code and gender, and a "wide row" that joins
them back together.  Every operator in the package takes its column names from
here, so the same code serves any table with this shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored table names, as they appear in a data folder.
STATE_TABLE = "star_state"
YEAR_TABLE = "star_year"
EDUCATION_TABLE = "star_education"
FACT_TABLE = "star_births"
FEED_TABLE = "birth_feed"
CSV_LINES_TABLE = "birth_csv_lines"

# Dimension names used in violation and member reports.
STATE_DIM = "state"
YEAR_DIM = "year_data"
EDUCATION_DIM = "education_level"

STATE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_abbreviation", T.StringType()),
])
YEAR_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("leap", T.BooleanType()),
])
EDUCATION_SCHEMA = T.StructType([
    T.StructField("education_level_code", T.IntegerType()),
    T.StructField("mother_education_level", T.StringType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("state_abbreviation", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("education_level_code", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("births", T.IntegerType()),
    T.StructField("mother_average_age", T.DecimalType(3, 1)),
    T.StructField("average_birth_weight", T.DecimalType(5, 1)),
])

# The wide row, in view order (also the CSV column order).
WIDE_COLUMNS = [
    "state", "state_abbreviation", "year", "gender", "mother_education_level",
    "education_level_code", "births", "mother_average_age", "average_birth_weight",
]
WIDE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("state_abbreviation", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("mother_education_level", T.StringType()),
    T.StructField("education_level_code", T.IntegerType()),
    T.StructField("births", T.IntegerType()),
    T.StructField("mother_average_age", T.DecimalType(3, 1)),
    T.StructField("average_birth_weight", T.DecimalType(5, 1)),
])
FEED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    + list(WIDE_SCHEMA.fields)
)
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FACT_KEY = ["state_abbreviation", "year", "education_level_code", "gender"]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
MEASURES = ["births", "mother_average_age", "average_birth_weight"]

# Maximum text lengths of the stored columns (VARCHAR limits).
TEXT_LIMITS = {
    "state": 50,
    "state_abbreviation": 2,
    "gender": 1,
    "mother_education_level": 255,
}
# Numeric limits: integer columns are 32-bit; decimals are (precision, scale).
INT_COLUMNS = ["year", "education_level_code", "births"]
DECIMAL_COLUMNS = {"mother_average_age": (3, 1), "average_birth_weight": (5, 1)}

# Allowed gender codes (the domain of the gender column).
GENDER_CODES = ("M", "F")

# Report defaults: the state threshold is strict, -9 is the "not stated" education code.
STATE_BIRTHS_THRESHOLD = 200000
EDUCATION_NOT_STATED = -9
DEFAULT_REPORT_YEARS = 3

# Report sections, in printing order.
SECTION_STATE = 1
SECTION_GENDER = 2
SECTION_EDUCATION = 3
SECTION_TOTAL = 4

METRIC_COLUMNS = [
    "births",
    "avg_mother_average_age", "min_mother_average_age", "max_mother_average_age",
    "avg_average_birth_weight", "min_average_birth_weight", "max_average_birth_weight",
]
METRIC_SCHEMA = T.StructType([
    T.StructField("births", T.LongType()),
    T.StructField("avg_mother_average_age", T.IntegerType()),
    T.StructField("min_mother_average_age", T.IntegerType()),
    T.StructField("max_mother_average_age", T.IntegerType()),
    T.StructField("avg_average_birth_weight", T.DecimalType(4, 3)),
    T.StructField("min_average_birth_weight", T.DecimalType(4, 3)),
    T.StructField("max_average_birth_weight", T.DecimalType(4, 3)),
])
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("section", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("member", T.StringType()),
    ]
    + list(METRIC_SCHEMA.fields)
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

#: The tables of the star with their schemas.
STAR_SCHEMAS = {STATE_TABLE: STATE_SCHEMA, YEAR_TABLE: YEAR_SCHEMA, EDUCATION_TABLE: EDUCATION_SCHEMA,
                FACT_TABLE: FACT_SCHEMA}
