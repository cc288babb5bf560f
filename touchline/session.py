"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs rely on: adaptive execution re-plans joins from measured sizes
# (broadcasting a dimension only when its shuffle output is proven small) and splits skewed
# partitions; UTC keeps dates stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "touchline", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs write lineage-cutting tables and their run folders below it, so on a cluster it must be
    shared storage visible to every executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a folder of this machine; a cluster may not.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "touchline needs a shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running warehouse jobs"
        )
    return found


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/touchline-{purpose}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, empty when nothing was ever written there.  Any other fault is raised,
    so that a passing storage error is not taken for an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and return it read back.

    This cuts the lineage like a reliable checkpoint, and later plans scan it as Parquet, so
    they read only the columns they use, push filters into the scan and know its size.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
