"""Materializing intermediate results in the cluster's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the session's checkpoint folder and
    return a DataFrame that reads it back, cutting the lineage behind it.

    Used where one intermediate result feeds several branches of a plan, or
    several passes of a solver, so that the input is not recomputed for
    each. The folder is the one ``spark.checkpoint.dir`` names; it must be
    shared by the driver and every executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder:
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by every executor")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
