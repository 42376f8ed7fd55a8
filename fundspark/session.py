"""Session defaults, shared work folders and small file-system helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "fundspark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution and UTC time; the UI stays off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage. Only a local session
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing.rstrip("/")
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="fundspark-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and drop its lineage.

    The folder is resolved first (see ``checkpoint_root``), so a session without a
    checkpoint directory fails clearly on a cluster instead of at the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job's outputs."""
    checkpoint_root(spark)
    return f"{checkpoint_root(spark)}/fundspark-work/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made in the block leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP_SETTING, "false")
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_SETTING, before)


class Passing:
    """``rows`` of a table stored for some steps of a job. ``remove`` deletes the folder that was made for them."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self._spark, self._path = df.sparkSession, work_folder(df.sparkSession, name)
        with brief_shuffles(self._spark):
            df.select("*").write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        fs, path = _fs(self._spark, self._path)
        fs.delete(path, True)


def _versions(spark: SparkSession, store: str) -> list[str]:
    fs, path = _fs(spark, store)
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(n for n in names if n.startswith("version-"))


def complete_versions(spark: SparkSession, store: str) -> list[str]:
    """Version folders of a store whose write was committed, oldest first."""
    return [v for v in _versions(spark, store) if path_exists(spark, f"{store}/{v}/_SUCCESS")]


def next_version(spark: SparkSession, store: str) -> str:
    """Name of a version folder after all others, whether these are complete or not."""
    found = _versions(spark, store)
    return f"version-{int(found[-1].rpartition('-')[2]) + 1 if found else 1:06d}"
