"""Session settings and the shared scratch location.

Library functions never change session settings; `build_session` is a
convenience for scripts and tests.  Jobs that write (refreshes, exports,
streams) need a folder every executor can reach: by default they take it from
the session's checkpoint directory, which a cluster points at shared storage.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and turns joins whose measured
# side is small into broadcast joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("ledgerline")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for written tables, taken from the session's checkpoint directory.

    When no checkpoint directory is configured and Spark runs in local mode, a
    private temporary folder is created and registered as the checkpoint
    directory.  On a cluster an unset directory is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")
