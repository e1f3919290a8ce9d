"""Shared working folders for jobs that write.

Jobs that store intermediate or published data need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; every run takes
a fresh sub-folder of it, so runs never collide and nothing has to be
cleared first. A session without that setting is refused rather than given a
machine-local folder, which executors on other hosts could not see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for working data."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder all executors can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def run_database(purpose: str) -> str:
    """A new catalog database name for one run, so concurrent runs never share tables."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
