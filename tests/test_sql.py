"""SQL surface: the leap-year function and the report table functions equal the DataFrame API."""

from __future__ import annotations

import pytest
from oracle import spark_rows

from vitalstar.functions.columns import leap_year
from vitalstar.operators import report as R
from vitalstar.plans import sql as SQ
from vitalstar.sources.tables import read_star


def test_leap_year_rule(spark):
    df = spark.createDataFrame([(1900,), (2000,), (2016,), (2017,), (None,), (-4,)], "y int")
    assert [r[0] for r in df.select(leap_year("y")).collect()] == [False, True, True, False, None, True]
    SQ.register_leap_year(spark)
    df.createOrReplaceTempView("some_years")
    got = [r[0] for r in spark.sql("SELECT is_leap_year(y) FROM some_years").collect()]
    assert got == [False, True, True, False, None, True]


def test_leap_flags_agree_with_stored_ones(spark, small_dir):
    SQ.register_leap_year(spark)
    read_star(spark, small_dir).year.createOrReplaceTempView("star_year")
    assert spark.sql("SELECT count(*) FROM star_year WHERE leap <> is_leap_year(year)").first()[0] == 0


@pytest.mark.parametrize("n", [0, 1, 3, 50])
def test_table_function_equals_dataframe(spark, small_dir, n):
    star = read_star(spark, small_dir)
    SQ.register_sql(spark, star)
    assert spark_rows(spark.sql(f"SELECT * FROM consolidated_report({n})")) == \
        spark_rows(R.consolidated_report(star, n))


def test_section_functions_equal_dataframe(spark, small_dir):
    star = read_star(spark, small_dir)
    SQ.register_sql(spark, star)
    year = R.year_bounds(star.year).first()[0] + 2
    assert spark_rows(spark.sql(f"SELECT * FROM report_states({year})")) == spark_rows(R.report_states(star, year))
    assert spark_rows(spark.sql(f"SELECT * FROM report_gender({year})")) == spark_rows(R.report_gender(star, year))
    assert spark_rows(spark.sql(f"SELECT * FROM report_education({year})")) == \
        spark_rows(R.report_education(star, year))


def test_table_function_rejects_negative_years(spark, small_dir):
    SQ.register_sql(spark, read_star(spark, small_dir))
    with pytest.raises(Exception, match="Invalid number of years"):
        spark.sql("SELECT * FROM consolidated_report(-1)").collect()
