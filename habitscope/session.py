"""Session helpers: a configured local session for development, and the shared work folder.

Jobs that write (reports, merges, loads, streams) keep their output and checkpoints under the
folder the cluster names in ``spark.checkpoint.dir``. In local mode, when none is set, a fresh
temporary folder is registered instead; on a cluster an unset directory is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "habitscope") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no UI."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


def split_hot_keys(spark: SparkSession) -> None:
    """Let Spark divide a join partition that one key dominates even where that takes another shuffle,
    as it does when a further table is joined on the same key."""
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """Among how many tasks to deal out so many narrow rows that are sorted or grouped there. One task's share,
    and so its memory, stays the same however many rows there are."""
    return max(1, -(-rows // ROWS_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; in local mode a temporary one is registered if unset."""
    sc = spark.sparkContext
    # The configured folder is stable across applications, so restarted jobs find their state;
    # the context's own checkpoint directory carries a per-application suffix.
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job output and checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="habitscope-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input: reruns over the same input resume there. The
    library version is part of the path, so a changed job never restores an older job's state."""
    from habitscope import __version__

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/habitscope-{__version__}/{job}/{digest}"
