"""Publish every run of the batch as one whole version.

Each run writes into a folder of its own. One row in the table of published runs then makes all of
its outputs readable at once; until that row is there, readers see the version before. Earlier versions
stay where they are and can be read by the day of their run.

A run that stops half way leaves no trace for readers. Started again, it goes on after the last step
that it finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.plans.batch import BatchRun, run_all_reports
from ordersmith.plans.staging import ParsedTable
from ordersmith.sources.catalog import load_report

PUBLISHED = "run_day date, version int, folder string"


class NotPublishedError(LookupError):
    """No version has been published for the run asked for."""


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every run: ``run_day``, ``version`` (from 0, raised when the run is repeated)
    and ``folder``."""
    try:
        rows = spark.read.schema(PUBLISHED).parquet(f"{root}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], PUBLISHED)
    return rows.groupBy("run_day").agg(F.max_by(F.struct("version", "folder"), "version").alias("v")).select("run_day", "v.*")


def publish_run(
    spark: SparkSession,
    root: str,
    run_day: dt.date,
    raw_orders: DataFrame | ParsedTable,
    raw_customers: DataFrame | ParsedTable,
    products: DataFrame,
) -> BatchRun:
    """Run the batch for ``run_day``, over raw tables or parsed ones, and publish all its outputs together.

    A repeated run becomes a new version of the same day and replaces nothing before it is whole."""
    root = root.rstrip("/")
    before = published_runs(spark, root).where(F.col("run_day") == run_day).first()
    version = before["version"] + 1 if before else 0
    folder = f"{root}/runs/{run_day:%Y-%m-%d}-{version}"
    run = run_all_reports(spark, raw_orders, raw_customers, products, folder, resume=True)
    # One row is one file, and a file appears whole or not at all.
    row = spark.createDataFrame([(run_day, version, folder)], PUBLISHED)
    row.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return run


def published_report(spark: SparkSession, root: str, name: str, run_day: dt.date | None = None) -> DataFrame:
    """A report as published by the run of ``run_day``, or by the latest run."""
    runs = published_runs(spark, root.rstrip("/"))
    run = (runs if run_day is None else runs.where(F.col("run_day") == run_day)).orderBy(F.desc("run_day")).first()
    if run is None:
        raise NotPublishedError(f"no published run{'' if run_day is None else f' of {run_day}'} under {root}")
    return load_report(spark, run["folder"], name)


def revenue_by_run(spark: SparkSession, root: str) -> DataFrame:
    """What every published run says about the revenue of each month, beside what the run before it
    said: ``run_day``, ``order_year_month``, ``total_revenue``, ``previous_revenue``."""
    said = None
    for number, run in enumerate(published_runs(spark, root.rstrip("/")).orderBy("run_day").collect()):
        report = load_report(spark, run["folder"], "monthly_revenue")
        rows = report.select(F.lit(run["run_day"]).alias("run_day"), F.lit(number).alias("number"), "order_year_month", "total_revenue")
        said = rows if said is None else said.unionByName(rows)
    if said is None:
        raise NotPublishedError(f"no published run under {root}")
    months = Window.partitionBy("order_year_month").orderBy("number")
    just_before = F.lag("number").over(months) == F.col("number") - 1
    previous = F.when(just_before, F.lag("total_revenue").over(months)).alias("previous_revenue")
    return said.select("run_day", "order_year_month", "total_revenue", previous)
