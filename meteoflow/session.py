"""Session helpers: building a session for local runs and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "meteoflow") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC is the session time zone because delivery timestamps are UTC and
    late-reading rules use the UTC calendar date. Adaptive execution stays on
    so that shuffle partitions coalesce and skewed joins split at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


#: Bytes of Parquet files that a task reads and of shuffled rows that tasks are joined up to, at most.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 16 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20}


def small_tasks(spark: SparkSession) -> None:
    """Bound the rows that one task groups or sorts.

    Readings take a few bytes each in files and when shuffled, so Spark's usual
    64 to 128 MB a task are tens of millions of them. Smaller settings stay.
    """
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in TASK_BYTES.items():
        if size(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))


#: Bytes of shuffled readings for each byte of their Parquet files, about.
SHUFFLED_PER_FILE_BYTE = 3


def small_shuffles(spark: SparkSession, path: str) -> None:
    """Bound the shuffled rows that one task takes of the table at ``path``, whatever its size.

    Spark joins small parts of a shuffle but doesn't split large ones, so their
    number has to grow with the table. A larger number stays.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    parts = SHUFFLED_PER_FILE_BYTE * size // TASK_BYTES["spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    if parts > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(parts))


#: Work roots of local sessions without the setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs keep tables, ledgers and streaming checkpoints under this folder so
    that they survive the loss of an executor or of the application. When the
    setting is absent and Spark runs in local mode, the session gets one
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="meteoflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{root.rstrip('/')}/lineage")
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared work root for one run of a job, deleted when the application ends."""
    path = f"{shared_work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    store.deleteOnExit(folder)
    return f"{path}/data"
