"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared storage
(HDFS, object store, NFS) so that lost executors and restarted jobs find it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "cropspark",
    shuffle_partitions: int = 200,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    shuffle partition holds roughly 128-256 MB; adaptive execution then coalesces
    small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Broadcast only sides whose measured size is below this bound; larger
        # sides fall back to a shuffled sort-merge join.
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, cores: int = 1) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of the input.

    At 100 TB and 256 MB per partition this is about 400,000; never fewer than
    the cores, so every core has work. Adaptive execution then merges partitions
    that turn out small and splits skewed ones.
    """
    return max(cores, -(-int(input_bytes) // int(target_bytes)))


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for a job reading ``input_bytes`` on ``cores`` executor cores."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, cores=cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs stay there after the session ends, so a later session finds, for
    example, a saved model. On a cluster the setting is required. A single-machine session (``local``
    master) without it gets a private temporary folder, since there the driver's
    disk is the only disk.
    """
    sc = spark.sparkContext
    # Spark's own checkpoint folder lies below the configured one, under a new name in every session.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cropspark-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///tmp/cropspark) before running jobs that write"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cropspark/{name}-{uuid.uuid4().hex[:12]}"


def named_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The one folder for results of this name over these tables; every session gets the same."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/cropspark/{name}-{tag}"
