"""Where jobs keep the tables they write.

Jobs never pick a machine-local folder on their own: stored tables, staging
data and streaming checkpoints live under the shared folder the cluster names
in ``spark.checkpoint.dir``. Each job run takes a fresh sub-folder there, so
runs never overwrite one another and a job only ever removes what it created.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from the session's settings.

    When it is unset and Spark runs in local mode (one machine, so any folder is
    shared), a scratch folder is set for the session; on a cluster an unset
    folder is an error rather than a silent machine-local fallback.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="strata-local-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` checkpointed (reliably) to the shared folder, cutting its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df):
    """``df`` written as Parquet under the shared folder and read back."""
    path = run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
