"""Cut lineage at fan-out points.

A table that many later steps read (the household table, the model table) is written to
the cluster's shared checkpoint folder, so later jobs read it instead of recomputing the
line scan, and a lost executor costs a re-read rather than a re-run of the whole chain.
Without a checkpoint folder the table is persisted (memory, spilling to disk) instead.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def fan_out(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_root = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if conf_root:
            sc.setCheckpointDir(conf_root)
            root = sc.getCheckpointDir()
    if root:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
