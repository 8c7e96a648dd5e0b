"""Where jobs keep the tables and stream state they write.

Jobs that write (ingestion, curation, exports, refreshes and streams) keep
their output under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read it back and a
restarted job finds its progress. The setting is read from the session;
nothing here invents a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by the driver and every executor"
        )
    return root


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared root. Without a run id
    a new one is made, so separate runs never see each other's output; pass
    the same id again to resume a stopped run."""
    return os.path.join(shared_root(spark), "passlens", job, run_id or uuid.uuid4().hex)
