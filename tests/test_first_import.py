"""Files from disk into an empty star, and fields and bounds at their extremes."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from vitalstar import jobs
from vitalstar import model as M
from vitalstar.operators import report as R
from vitalstar.plans import sql as SQ
from vitalstar.sources.csv_files import csv_lines_by_year, read_csv_files
from vitalstar.sources.tables import read_star

# The rows of these files are made up for the test.
HEADER = "State,Code,Year,Sex,Education,Level,Births,Age,Weight\n"


def test_import_opens_its_files_once(spark, scratch, monkeypatch):
    Path(scratch, "a.csv").write_text(HEADER + "South,SO,2002,F,None,1,10,30.0,3000.0\n")
    kept, load = [], jobs.L.import_csv_files

    def seen(lines, *rest):
        kept.append(lines.storageLevel.useDisk)
        return load(lines, *rest)

    monkeypatch.setattr(jobs.L, "import_csv_files", seen)
    assert jobs.import_csv_path(spark, f"{scratch}/a.csv", f"{scratch}/out").first()["facts_added"] == 1
    assert kept == [True]


def test_lines_are_numbered_across_blocks(spark, scratch):
    Path(scratch, "long.csv").write_text("".join(f"line {i}\r\n" for i in range(1, 20001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_files(spark, f"{scratch}/long.csv").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["line"]) for r in rows) == [(i, f"line {i}\r") for i in range(1, 20001)]


def _lines(spark, *texts):
    return spark.createDataFrame([("f", i + 2, None, t) for i, t in enumerate(texts)],
                                 "source_file string, line_no int, landed_at timestamp, line string")


def test_extreme_bounds(spark, small_dir):
    star = read_star(spark, small_dir)
    SQ.register_sql(spark, star)
    n = spark.sql("SELECT * FROM consolidated_report(2147483647)").count()
    assert n == R.consolidated_report(star, 2147483647).count() > 0
    assert jobs.filter_year_range(spark, small_dir, None, None).count() == 0
    assert jobs.filter_year_range(spark, small_dir).count() == star.year.count()


def test_published_fields_are_quoted_where_needed(spark):
    # Made-up names with each character that needs quotes, and one that doesn't.
    names = ['a "b"', "", " c ", "d,e", "plain"]
    wide = spark.createDataFrame([(n, f"{i}", 2001, "F", "x", 10 - i, 1, Decimal("28.0"), Decimal("3300.5"))
                                  for i, n in enumerate(names)], M.WIDE_SCHEMA)
    lines = [r["line"] for r in csv_lines_by_year(wide).orderBy("line_no").collect()]
    assert lines[0] == ",".join(M.WIDE_COLUMNS)
    assert [line.removesuffix(f",{i},2001,F,x,{10 - i},1,28.0,3300.5") for i, line in enumerate(lines[1:])] == [
        '"a ""b"""', '""', " c ", '"d,e"', "plain"]
