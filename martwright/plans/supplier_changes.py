"""Keep a stored supplier table current from a log of inserts, updates and deletions.

Changes may arrive late, out of order or twice. The stored table therefore keeps
the newest change of every supplier, deletions included: an older change that
arrives later is recognised, also after its supplier is gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.plans import publish, versions
from martwright.schemas import SUPPLIER, SUPPLIER_LOG

TABLE, SET_ASIDE = "supplier_changes", "supplier_changes_set_aside"
DELETED = "D"
CHANGE_COLUMNS = ("S_SUPPKEY", "SL_VERSION", "SL_RECORDNO", "SL_CHANGE", *(c for c, _ in SUPPLIER.columns if c != "S_SUPPKEY"))
CHANGES = T.StructType([T.StructField(c, SUPPLIER_LOG.type_of(c)) for c in CHANGE_COLUMNS])
LOGGED = T.StructType([T.StructField(c, kind) for c, kind in SUPPLIER_LOG.columns])


def newest_changes(changes: DataFrame) -> DataFrame:
    """Each supplier's change of the highest version, and of the highest record number among equal versions.

    Tasks send one change per supplier, however many a supplier has.
    """
    newest = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("SL_VERSION", "SL_RECORDNO"))
    return changes.groupBy(F.col("S_SUPPKEY").alias("_key")).agg(newest.alias("newest")).select("newest.*")


def apply_changes(log: DataFrame, folder: str, database: str) -> None:
    """Bring the suppliers stored under ``folder`` and shown in ``database`` up to date with a portion of the log.

    ``log`` holds load dates as text. Changes without a supplier key or version are
    set aside whole in a table of their own, once each, and have no other effect.
    Both tables are stored anew and switched over when complete, so readers always
    find whole ones and a portion can be applied again after a stopped run.
    """
    usable = F.col("S_SUPPKEY").isNotNull() & F.col("SL_VERSION").isNotNull()
    _renew(log.where(~usable).select(*LOGGED.names), folder, database, SET_ASIDE, LOGGED,
           lambda rows: rows.dropDuplicates(["SL_RECORDNO"]))
    _renew(log.where(usable).select(*CHANGE_COLUMNS), folder, database, TABLE, CHANGES, newest_changes)


def _renew(arrived: DataFrame, folder: str, database: str, table: str, schema: T.StructType, reduced) -> None:
    spark, new = arrived.sparkSession, f"{folder.rstrip('/')}/{table}/version-{uuid.uuid4().hex}"
    if publish.table_exists(spark, database, table):
        arrived = spark.table(publish.qualified(database, table)).unionByName(arrived)
    reduced(arrived).write.mode("error").parquet(new)
    versions.switch_table(spark, database, table, new, schema)


def current_suppliers(spark: SparkSession, database: str) -> DataFrame:
    """The suppliers that exist, each as its newest change left it."""
    stored = spark.table(publish.qualified(database, TABLE))
    return stored.where(~F.col("SL_CHANGE").eqNullSafe(DELETED)).drop("SL_CHANGE")


def set_aside(spark: SparkSession, database: str) -> DataFrame:
    """The changes that name no supplier or version, as they arrived."""
    return spark.table(publish.qualified(database, SET_ASIDE))
