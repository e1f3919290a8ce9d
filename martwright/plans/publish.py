"""Store reports as Parquet folders and publish them as external catalog tables.

A published table is only a name and a column list over a folder: dropping
it never deletes the folder's files, and tables that own their files
(managed tables) are refused rather than dropped. A report is published only
after its folder has been written, and only when the stored files carry
exactly the declared columns and types.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.schemas import REPORT_FOLDERS, REPORT_SCHEMAS

log = logging.getLogger(__name__)


class PublishRefused(RuntimeError):
    """A table cannot be published or unpublished safely."""


class RefreshFailed(RuntimeError):
    """One or more reports of a refresh failed; the others were still published."""


def _q(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_q(database)}.{_q(table)}"


def text_literal(value: str) -> str:
    """A SQL string literal for a folder path."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_report(report: DataFrame, path: str) -> None:
    """Replace the folder's whole contents with the report as unpartitioned Parquet.

    The write goes through Spark's file commit protocol: task output becomes
    visible only at job commit, and failed tasks are retried on other
    executors. An overwrite is not atomic: where readers must never miss the earlier
    report, use :mod:`martwright.plans.versions`.
    """
    report.write.mode("overwrite").parquet(path)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at a given location."""
    where = "" if location is None else f" LOCATION {text_literal(location)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{where}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def unpublish_report(spark: SparkSession, database: str, table: str) -> bool:
    """Drop the table definition if it exists, keeping its files.

    Returns whether a table was dropped. A managed table, whose drop would
    delete its data, is refused.
    """
    if not table_exists(spark, database, table):
        return False
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    if kind != "EXTERNAL":
        raise PublishRefused(f"{database}.{table} is a {kind} table that owns its files; not dropped")
    spark.sql(f"DROP TABLE {qualified(database, table)}")
    return True


def stored_schema_problems(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Differences between the Parquet files at ``path`` and the declared columns."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is stored as {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    return problems


def publish_report(spark: SparkSession, database: str, table: str, path: str,
                   schema: T.StructType) -> DataFrame:
    """Define ``database.table`` over the report folder with the declared columns.

    Copies no data. Refuses files that lack a declared column or store it with
    another type; an existing external definition of the name is dropped
    first, without deleting files. Returns the published table.
    """
    problems = stored_schema_problems(spark, path, schema)
    if problems:
        raise PublishRefused(f"{database}.{table}: " + "; ".join(problems))
    unpublish_report(spark, database, table)
    columns = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {qualified(database, table)} ({columns}) USING parquet LOCATION {text_literal(path)}")
    return spark.table(qualified(database, table))


def publish_named(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """Publish one of the five reports under its fixed name and column list."""
    return publish_report(spark, database, table, path, REPORT_SCHEMAS[table])


def preview_rows(report: DataFrame, keys: tuple[str, ...], n: int = 100) -> DataFrame:
    """The first ``n`` rows of a stored report under its sort keys (nulls first).

    With a single sort key, the ``n`` smallest keys are found first from the
    key column alone; the rows are then read with a plain bound on the key,
    which reaches the Parquet reader, so row groups beyond the bound are
    skipped instead of every column of the whole report being read.
    """
    ordered = [F.col(k).asc_nulls_first() for k in keys]
    if len(keys) != 1:
        return report.orderBy(*ordered).limit(n)
    key = F.col(keys[0])
    smallest = report.select(key).where(key.isNotNull()).orderBy(key).limit(n).collect()
    wanted = key.isNull() if not smallest else key.isNull() | (key <= F.lit(smallest[-1][0]))
    return report.where(wanted).orderBy(*ordered).limit(n)


def show_preview(report: DataFrame, keys: tuple[str, ...], n: int = 100) -> None:
    """Print the first ``n`` sorted rows, untruncated, for the job log."""
    preview_rows(report, keys, n).show(n, truncate=False)


@dataclass(frozen=True)
class ReportSpec:
    """How to build one report and where it goes."""

    table: str
    build: Callable[[], DataFrame]
    sort_keys: tuple[str, ...]

    @property
    def folder(self) -> str:
        return REPORT_FOLDERS[self.table]


def store_and_publish(spark: SparkSession, spec: ReportSpec, target_root: str, database: str,
                      preview: bool = True) -> DataFrame:
    """Build one report, write its folder, print its preview and publish it.

    The report is computed once, by the write; the preview reads the stored
    copy, so the raw tables are not scanned twice. The report's Spark jobs
    carry a description naming it, so event logs show which report each job
    belongs to even when several reports run at once.
    """
    path = f"{target_root.rstrip('/')}/{spec.folder}"
    context = spark.sparkContext
    context.setJobDescription(f"report {spec.table}: write {path}")
    try:
        write_report(spec.build(), path)
        log.info("stored report %s in %s", spec.table, path)
        if preview:
            context.setJobDescription(f"report {spec.table}: preview")
            show_preview(spark.read.parquet(path), spec.sort_keys)
        context.setJobDescription(f"report {spec.table}: publish {database}.{spec.table}")
        table = publish_named(spark, database, spec.table, path)
        log.info("published %s.%s over %s", database, spec.table, path)
        return table
    finally:
        context.setJobDescription(None)


def refresh_reports(spark: SparkSession, specs: Mapping[str, ReportSpec], target_root: str,
                    database: str, preview: bool = True, parallel: int = 5) -> DataFrame:
    """Rebuild, store and publish every report; one failure does not stop the others.

    Reports are independent, so up to ``parallel`` of them run at once, each
    from its own driver thread, so one report's jobs fill the cores that another's
    leave free. Within a report the order
    is fixed: write the folder, then publish the table. Each folder is
    replaced whole and each table re-created over it, so a rerun after a
    stopped run leaves exactly what one clean run leaves. Raises
    :class:`RefreshFailed` at the end when any report failed. Returns one row
    per published table with the rows read back from it.
    """
    return attempt_all({table: lambda spec=spec: store_and_publish(spark, spec, target_root, database, preview)
                        for table, spec in specs.items()}, parallel)


def attempt_all(tasks: Mapping[str, Callable[[], DataFrame]], parallel: int = 5) -> DataFrame:
    """Run the publication of each table, up to ``parallel`` at once, whether or not others fail.

    Raises :class:`RefreshFailed` at the end if any did. Returns one row per
    published table with the rows read back from it.
    """
    published: dict[str, DataFrame] = {}
    failures: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {table: pool.submit(task) for table, task in tasks.items()}
        for table, future in futures.items():
            try:
                published[table] = future.result()
            except Exception as err:
                log.exception("report %s failed", table)
                failures[table] = err
    if failures:
        raise RefreshFailed(f"reports failed: {sorted(failures)}") from next(iter(failures.values()))
    return _row_counts(published)


def _row_counts(published: Mapping[str, DataFrame]) -> DataFrame:
    counts = [t.groupBy().count().select(F.lit(name).alias("table_name"),
                                         F.col("count").alias("row_count"))
              for name, t in published.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_stored(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Publish the five reports stored under ``root``, without writing any of their files.

    Every table is attempted; raises :class:`RefreshFailed` at the end when one
    was refused or its folder is missing. Returns one row per published table.
    """
    return attempt_all({table: lambda table=table, folder=folder: publish_named(spark, database, table, f"{root.rstrip('/')}/{folder}")
                        for table, folder in REPORT_FOLDERS.items()})
