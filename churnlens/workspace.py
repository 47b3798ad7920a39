"""Where jobs keep their outputs, and size-checked broadcasts.

Written tables and checkpoints go under the shared folder the cluster names in
`spark.checkpoint.dir`. A session without one (a local test session) gets a fresh
temporary folder; a cluster session without one is refused, because a folder on
one machine is not visible to the others.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a side is never broadcast; a checked side this small fits in
# every executor's memory several times over.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set only when the session has none and runs locally."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="churnlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def has_at_most(df: DataFrame, rows: int) -> bool:
    """Whether df holds no more than `rows` rows, reading at most rows + 1 of them."""
    return df.limit(rows + 1).count() <= rows


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """df marked for broadcast when a count proves it small; otherwise df as it is, for a shuffle join."""
    return F.broadcast(df) if has_at_most(df, rows) else df
