"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and
# partition counts at runtime from real sizes; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quire", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only
    a local-mode session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quire-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/quire/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the checkpoint root where ``job`` keeps its progress over ``source`` from call to call."""
    return f"{checkpoint_root(spark)}/quire/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions that run inside tasks (pandas UDFs, stateful stream
    functions) then need no installed copy of this package on executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20,
                executor_cores: int = 4, executors: int = 1000) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each, so a
    task's working set fits executor memory; adaptive execution starts from
    that many shuffle partitions and merges small ones at runtime.
    """
    partitions = max(executor_cores * executors, input_bytes // partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
