"""Session-level helpers: where scratch and output data live, and how plans are cut.

Level-wise mining and incremental table maintenance reuse intermediate results several
times.  Instead of letting lineage grow, each such result is written as Parquet into a
folder below the cluster's shared checkpoint directory (``spark.checkpoint.dir``) and
read back.  Written tables survive executor loss and carry exact file statistics, which
adaptive query execution uses to pick broadcast or shuffle joins at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "basketry.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  Only a local session without one gets a
    fresh temporary folder, which is also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="basketry-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder a job writes its named output to, replacing what an earlier run left there.

    ``out_dir`` wins; then the session setting ``basketry.output.dir``; then a stable
    folder below the shared checkpoint directory.
    """
    base = out_dir or spark.conf.get(_OUTPUT_CONF, None)
    if not base:
        base = shared_dir(spark) + "/basketry-output"
    return base.rstrip("/") + "/" + name


class Scratch:
    """A run-specific folder below the shared directory for materialized intermediates."""

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/basketry-scratch/{label}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:03d}-{name}"

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a DataFrame that reads the written copy."""
        target = self.path(name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    read = df.sparkSession.read.schema(df.schema)
    if partition_by:
        read = read.option("basePath", path)
    out = read.parquet(path)
    return out.select(*df.columns)


def write_text_lines(df: DataFrame, column: str, path: str, partition_by: str | None = None) -> None:
    """Write one text line per row of ``column`` at ``path``, replacing earlier output."""
    cols = [column] + ([partition_by] if partition_by else [])
    writer = df.select(*cols).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
