"""Keep a published table current while files keep arriving.

Spark reads the arriving files as a stream and holds the running totals in its own
checkpointed state, which records with them which files they cover: after a stop
or a failure, no file is skipped or counted twice. Each batch then stores the
whole result in a new folder and moves the table there in one step, so readers
always find a complete result. Earlier folders are kept; how long is for the
operator to decide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.versions import switch_table
from martwright.schemas import RawTable
from martwright.sources.scan import typed


def arriving(spark: SparkSession, folder: str, declared: T.StructType, max_files: int | None = None) -> DataFrame:
    """The rows of Parquet files that arrive in ``folder``, at most ``max_files`` a batch.

    Files that are there already tell how columns are stored, and an error is
    raised if they contradict each other; without any, the declared types are
    expected. A column that a single file lacks is null there.
    """
    try:
        stored = spark.read.option("mergeSchema", True).parquet(folder).schema
    except AnalysisException:  # nothing has arrived yet
        stored = declared
    reader = spark.readStream.schema(stored)
    return (reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)).parquet(folder)


def arriving_table(spark: SparkSession, folder: str, table: RawTable, max_files: int | None = None) -> DataFrame:
    """Arriving files of a raw table, checked and typed as its ordinary scan."""
    declared = T.StructType([T.StructField(name, kind) for name, kind in table.columns])
    return typed(arriving(spark, folder, declared, max_files), table, strict=False)


def keep_current(totals: DataFrame, result: Callable[[DataFrame], DataFrame], schema: T.StructType, store: str,
                 database: str, table: str, *, available_now: bool = False,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a query that publishes ``result(totals)`` as ``database.table`` after every batch.

    ``totals`` is an aggregation over streams. Progress, state and results lie
    under ``store``. With ``available_now`` the query ends once all files that
    are there have been taken; otherwise it runs until it is stopped.
    """
    store = store.rstrip("/")

    def publish(batch: DataFrame, number: int) -> None:
        folder = f"{store}/results/batch-{number}-{uuid.uuid4().hex[:12]}"
        result(batch).write.parquet(folder)
        # Each session remembers where a table lies, and a batch has a session of its own.
        switch_table(totals.sparkSession, database, table, folder, schema)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", f"{store}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
