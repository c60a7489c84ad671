"""Session settings and the shared output folder.

Jobs never pick a machine-local folder for their output.  They write below
the shared folder the cluster names in ``spark.checkpoint.dir`` (the same
folder reliable checkpoints use), so that written tables and checkpoints
survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

#: Settings a library session is expected to run with.  AQE re-plans joins at
#: runtime (broadcast only when the measured side is small, skew-join splitting
#: for the self-service kiosk and popular books), coalesces small shuffle
#: partitions, and the session clock is UTC so dates derived from timestamps
#: do not depend on the host.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of :data:`RECOMMENDED_CONF` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Most bytes of a file, and of shuffled rows, that one task should read.  Rows take many
#: times this room in a task's hash tables and sorts.
READ_BYTES, SHUFFLED_BYTES = 32 << 20, 16 << 20
#: Bytes of stored tables for each partition that a shuffle begins with.
STORED_BYTES = 4 << 20
#: Takes less room than Spark's usual codec for the ids and titles that most columns hold.
CODEC = "zstd"


def fit_partitions(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> None:
    """Let a session's tasks grow in number with the stored tables ``names``, and not in memory.

    Spark joins small partitions of a shuffle but doesn't split those of a grouping, so
    a shuffle must begin with enough of them.  As many should be left of a large shuffle:
    sorted keys take so few bytes that partitions joined by their bytes hold millions of rows.
    These numbers are only ever raised, and sizes that were set for the session stay.
    Tables and staged results are written with :data:`CODEC`, unless the session names another.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    paths = [spark._jvm.org.apache.hadoop.fs.Path(folder, f"{name}.parquet") for name in names]
    stored = sum(files.getContentSummary(path).getLength() for path in paths if files.exists(path))
    given, least = spark.conf.getAll, spark.conf.get("spark.sql.shuffle.partitions")
    for key in ("initialPartitionNum", "minPartitionNum"):
        key = f"spark.sql.adaptive.coalescePartitions.{key}"
        if stored // STORED_BYTES > int(given.get(key) or least):
            spark.conf.set(key, str(stored // STORED_BYTES))
    for key, value in (("spark.sql.files.maxPartitionBytes", READ_BYTES), ("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES),
                       ("spark.sql.parquet.compression.codec", CODEC)):
        if key not in given:
            spark.conf.set(key, str(value))


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none on a cluster: a job must not fall back
    to a folder that only one machine can see.  Works without a local
    ``SparkContext`` too (Spark Connect sessions).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    try:
        context = spark.sparkContext
        root = root or context.getCheckpointDir()
    except Exception:
        context = None
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        # A single-process session has no other machine to share with: a
        # fresh private folder is as good as a shared one there.
        root = _LOCAL_ROOTS.setdefault(id(spark), tempfile.mkdtemp(prefix="run-"))
        if context is not None and not context.getCheckpointDir():
            context.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; lendlake jobs write their tables "
            "and staged results below that shared folder"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/lendlake/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str = "stage", **options: object) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a plan is consumed several times or must be cut short: the
    data is computed once (a reliable ``checkpoint`` of an uncached plan
    computes it twice) and survives the loss of any executor.  ``options`` go
    to the Parquet writer.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/lendlake/stage/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
