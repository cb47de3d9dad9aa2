"""Where jobs keep intermediate tables.

Intermediate results that several steps reuse are written as Parquet under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``. That cuts lineage, so a lost
executor never forces recomputation from the raw scan, and every step reads one stored copy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A local-mode session
    without one, where every task runs on this machine, gets a fresh temporary folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/clicktrail/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back."""
    return _stored(df, scratch_path(df.sparkSession, purpose))


def _stored(df: DataFrame, path: str, **options: str) -> DataFrame:
    schema = df.schema
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, dropped when the job no longer reads them.

    It deletes only tables it has written itself.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self._paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write ``df`` and read it back; ``name`` must be new or dropped. ``options`` go to
        Spark's Parquet writer."""
        if name in self._paths:
            raise ValueError(f"{name} is already stored")
        self._paths[name] = f"{self.root}/{name}-{uuid.uuid4().hex}"
        return _stored(df, self._paths[name], **options)

    def drop(self, *names: str) -> None:
        """Delete the named tables, or all of them if none is named."""
        for name in names or list(self._paths):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle width, used where a job must fix a partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def split_large_methods(spark: SparkSession) -> None:
    """Have Spark split the code of queries with many long expressions into several methods.

    The JVM never compiles a method above 8000 bytes and would interpret it for every row. This
    turns on a setting of the session.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
