"""Structured Streaming jobs over landed feed files and landed CSV lines.

Every job reads a folder that upstream systems land Parquet files into
(``readStream`` with a fixed schema), processes each micro-batch, and keeps
its progress in a checkpoint folder, so a stopped job restarts where it was.
Micro-batches are handled with ``foreachBatch`` and each epoch's output is
written under its own epoch folder with a marker written last: a replayed
epoch (after a failure between writing and committing) finds its marker and
is skipped, or finishes what it started, so nothing is applied twice.

* ``stream_feed_load``   load each micro-batch's deliveries, in arrival
  order, into the star left by earlier epochs (the ordered loader).
* ``stream_csv_import``  the same for landed CSV lines, file by file.
* ``stream_feed_report`` keep the consolidated report current: a stateful
  streaming aggregate keeps partial metrics per report cell in the state
  store, and each epoch publishes the report rolled up from those cells.
* ``stream_batch_violations`` append each delivery's rule violations.
* ``stream_new_members`` first arrival of each code the star lacks, as a
  stateful streaming aggregate.

Each delivery (batch or file) is expected to land whole within one file
commit, which is how the upstream lands them; any year may arrive at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar import model as M
from vitalstar.functions.columns import code_text
from vitalstar.operators import quality as Q
from vitalstar.operators import report as R
from vitalstar.plans import loads as L
from vitalstar.sources.star_store import has_star, open_star, read_loaded
from vitalstar.sources.steps import exists, finished, touch, write_new
from vitalstar.sources.tables import Star


MEMBER_SCHEMA = "dimension string, code string, first_arrived_at timestamp, first_batch_id bigint"


def read_landed(spark: SparkSession, landing: str, schema) -> DataFrame:
    """A streaming DataFrame over Parquet files landed under ``landing`` (a path or glob)."""
    return spark.readStream.schema(schema).parquet(landing)


def _list_epochs(spark: SparkSession, folder: str) -> list[int]:
    """Committed epoch numbers under ``folder`` (folders ``epoch=N`` with a marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_COMMITTED")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str = "append") -> None:
    """Process everything landed so far, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --------------------------------------------------------------------------- loads

def stream_feed_load(spark: SparkSession, landing: str, base: Star, work: str) -> DataFrame:
    """Load landed feed batches as they arrive; returns the per-batch outcomes so far.

    Each epoch loads its batches in (arrived_at, batch_id) order into the star
    that earlier epochs left in ``<work>/star``.  An epoch that runs again after
    a failure finds its batches judged and adds nothing twice.
    """
    def handle(df: DataFrame, epoch_id: int) -> None:
        L.load_feed_in_order(df, base, f"{work}/star")

    _run(read_landed(spark, landing, M.FEED_SCHEMA), handle, f"{work}/checkpoint")
    return read_loaded(spark, f"{work}/star", "batches", L.BATCH_OUTCOMES)


def stream_csv_import(spark: SparkSession, landing: str, base: Star, work: str) -> DataFrame:
    """Import landed CSV files as they arrive, all or nothing per file; per-file outcomes."""
    def handle(df: DataFrame, epoch_id: int) -> None:
        L.import_csv_files(df, base, f"{work}/star")

    _run(read_landed(spark, landing, M.CSV_LINES_SCHEMA), handle, f"{work}/checkpoint")
    return read_loaded(spark, f"{work}/star", "files", L.FILE_OUTCOMES)


def current_star(spark: SparkSession, base: Star, work: str) -> Star:
    """The star after every finished epoch of a streaming load in ``work``."""
    return open_star(spark, f"{work}/star") if has_star(spark, f"{work}/star") else base


def _union_epochs(spark: SparkSession, epochs: str, table: str, schema) -> DataFrame:
    """The union of one output table over all committed epochs (empty when none)."""
    paths = [p for e in _list_epochs(spark, epochs) if (p := finished(spark, f"{epochs}/epoch={e}/{table}"))]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# --------------------------------------------------------------------------- report

def stream_feed_report(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Keep the consolidated report over the landed feed current; returns the latest report.

    The streaming state is one row of partial metrics per report cell, so it
    grows with distinct (year, state, gender, code, label) values, not with
    rows.  Each epoch rolls the cells up into the report and publishes it.
    """
    reports = f"{work}/reports"
    cells = R.report_cells(read_landed(spark, landing, M.FEED_SCHEMA).select(*M.WIDE_COLUMNS))

    def handle(df: DataFrame, epoch_id: int) -> None:
        folder = f"{reports}/epoch={epoch_id}"
        if exists(spark, f"{folder}/_COMMITTED"):
            return
        write_new(R.report_from_wide(df, pre_aggregated=True), f"{folder}/report")
        touch(spark, f"{folder}/_COMMITTED")

    _run(cells, handle, f"{work}/checkpoint", output_mode="complete")
    done = _list_epochs(spark, reports)
    if not done:
        return spark.createDataFrame([], M.REPORT_SCHEMA)
    return spark.read.schema(M.REPORT_SCHEMA).parquet(finished(spark, f"{reports}/epoch={done[-1]}/report"))


# --------------------------------------------------------------------------- checks and members

def stream_batch_violations(spark: SparkSession, landing: str, base: Star, work: str) -> DataFrame:
    """Append each arriving batch's load-rule violations (each batch judged alone)."""
    epochs = f"{work}/epochs"

    def handle(df: DataFrame, epoch_id: int) -> None:
        folder = f"{epochs}/epoch={epoch_id}"
        if exists(spark, f"{folder}/_COMMITTED"):
            return
        rows = df.select("batch_id", *M.WIDE_COLUMNS)
        write_new(Q.batch_violations(rows, ["batch_id"], base.state, base.education, base.births), f"{folder}/violations")
        touch(spark, f"{folder}/_COMMITTED")

    _run(read_landed(spark, landing, M.FEED_SCHEMA), handle, f"{work}/checkpoint")
    return _union_epochs(spark, epochs, "violations", "batch_id bigint, rule string, violations bigint")


def stream_new_members(spark: SparkSession, landing: str, base: Star, work: str) -> DataFrame:
    """First arrival (time, then least batch id) of each code the stored star lacks."""
    feed = read_landed(spark, landing, M.FEED_SCHEMA)

    def absent(code: str, dim: DataFrame, name: str) -> DataFrame:
        return (
            feed.filter(F.col(code).isNotNull())
            .join(dim.select(code).distinct(), code, "left_anti")
            .select(F.lit(name).alias("dimension"), code_text(code).alias("code"), "arrived_at", "batch_id")
        )

    members = (
        absent("state_abbreviation", base.state, M.STATE_DIM)
        .unionByName(absent("year", base.year, M.YEAR_DIM))
        .unionByName(absent("education_level_code", base.education, M.EDUCATION_DIM))
        .groupBy("dimension", "code")
        .agg(F.min(F.struct("arrived_at", "batch_id")).alias("first"))
    )
    snapshots = f"{work}/snapshots"

    def handle(df: DataFrame, epoch_id: int) -> None:
        folder = f"{snapshots}/epoch={epoch_id}"
        if exists(spark, f"{folder}/_COMMITTED"):
            return
        write_new(df.select("dimension", "code", F.col("first.arrived_at").alias("first_arrived_at"),
                            F.col("first.batch_id").alias("first_batch_id")), f"{folder}/members")
        touch(spark, f"{folder}/_COMMITTED")

    _run(members, handle, f"{work}/checkpoint", output_mode="complete")
    done = _list_epochs(spark, snapshots)
    if not done:
        return spark.createDataFrame([], MEMBER_SCHEMA)
    return spark.read.schema(MEMBER_SCHEMA).parquet(finished(spark, f"{snapshots}/epoch={done[-1]}/members"))
