"""Replace published reports so that readers always find a complete one.

Every run stores its reports in folders of their own and only then moves each
published table to its new folder, in one change of the catalog. A run that stops
or fails leaves the tables as they were, over files that nothing has touched.
Other sessions that have read a table go on reading its earlier version, whole,
until they refresh it.
Folders of earlier versions are kept; how long is for the operator to decide.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martwright.plans import publish
from martwright.schemas import REPORT_SCHEMAS

log = logging.getLogger(__name__)


def switch_table(spark: SparkSession, database: str, table: str, folder: str, schema: T.StructType) -> DataFrame:
    """Let ``database.table``, of these columns, show what is stored in ``folder``; returns the table.

    Files without the declared columns and types are refused, and so is a table
    that owns its files or was declared with other columns, since neither can be
    moved in one step. What the table shows then stays as it is.
    """
    name = publish.qualified(database, table)
    problems = publish.stored_schema_problems(spark, folder, schema)
    if problems:
        raise publish.PublishRefused(f"{database}.{table}: " + "; ".join(problems))
    if not publish.table_exists(spark, database, table):
        return publish.publish_report(spark, database, table, folder, schema)
    kind = spark.catalog.getTable(f"{database}.{table}").tableType
    if kind != "EXTERNAL":
        raise publish.PublishRefused(f"{database}.{table} is a {kind} table that owns its files")
    if [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
        raise publish.PublishRefused(f"{database}.{table} is declared with other columns; unpublish it first")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {publish.text_literal(folder)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def publish_version(spark: SparkSession, specs: Mapping[str, publish.ReportSpec], target_root: str, database: str,
                    parallel: int = 5) -> DataFrame:
    """Build every report into a new folder under ``target_root``, then switch its table to it.

    Reports don't wait for each other: one that fails keeps its earlier version,
    and the run raises :class:`~martwright.plans.publish.RefreshFailed` once all
    have been attempted. Returns one row per table with the rows read back from it.
    """
    version = uuid.uuid4().hex

    def run(spec: publish.ReportSpec) -> DataFrame:
        folder = f"{target_root.rstrip('/')}/{spec.folder}/version-{version}"
        spec.build().write.mode("error").parquet(folder)
        log.info("stored report %s in %s", spec.table, folder)
        return switch_table(spark, database, spec.table, folder, REPORT_SCHEMAS[spec.table])

    return publish.attempt_all({table: lambda spec=spec: run(spec) for table, spec in specs.items()}, parallel)
