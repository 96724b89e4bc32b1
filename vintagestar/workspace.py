"""Where jobs put the folders they write.

Jobs that write (dated layers, star runs, stream checkpoints) need a folder that every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; we read it from the session and
give every job run its own fresh sub-folder, so concurrent or repeated runs never collide.

Only when the setting is absent on a local master (tests, a laptop) do we create a temporary
folder and register it as the checkpoint directory. On a cluster without the setting we refuse
to guess, because a machine-local folder would not be shared by the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediates."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a shared folder is required on a cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vintagestar-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/vintagestar/{purpose}-{uuid.uuid4().hex[:12]}"
