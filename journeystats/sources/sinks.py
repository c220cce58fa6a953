"""Writers: CSV export, table replacement and quarantine outputs."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), made known to the context.

    The configured folder is the shared location a cluster names for durable
    job state, and it is stable across applications, so a restarted streaming
    job finds its progress again. When nothing is configured, a fresh local
    folder is used, but only when Spark runs in local mode: on a cluster a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="journeystats-"))
    return sc.getCheckpointDir()


BROADCAST_BYTES = 64 << 20  # the most that a table sent to every executor may take, as text


def takes_at_most(table: DataFrame, max_bytes: int) -> bool:
    """Whether all rows of ``table``, written as text, take at most ``max_bytes``."""
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= max_bytes


def small_side(table: DataFrame) -> DataFrame:
    """``table`` for a join with many rows: sent to every executor if it is small, else joined by shuffling both sides.

    The table is checkpointed first, so that measuring and joining it compute it once.
    """
    table = cut_lineage(table)
    return F.broadcast(table) if takes_at_most(table, BROADCAST_BYTES) else table


def source_key(path: str) -> str:
    """A short stable name for an input location, so outputs of different inputs never share a folder."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's outputs under the checkpoint folder (see :func:`checkpoint_root`)."""
    return "/".join([checkpoint_root(spark).rstrip("/"), WORK_FOLDER, *parts])


CSV_NULL = "\\N"  # marker for a null field, distinct from an empty string


WORK_FOLDER = "journeystats-work"  # this library's folder under the checkpoint folder


def _new_version(path: str) -> str:
    """A folder in ``path`` that sorts after all earlier versions."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str:
    """The newest version in ``path`` whose write succeeded."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [str(f.getPath()) for f in store.listStatus(folder)] if store.exists(folder) else []
    done = [v for v in versions if store.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete table in {path}")
    return max(done)


def write_csv_folder(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed, comma-separated files in a new version of ``path``; returns that version's folder.

    Nulls are written as ``\\N`` and empty strings as a quoted empty field, so
    both read back as they were (with :func:`read_csv`); quotes inside text are
    escaped by doubling, and surrounding white space is kept, so commas,
    quotes, trailing spaces and non-ASCII text survive.
    """
    target = _new_version(path)
    (
        df.write
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    return target


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with the rows of ``df``; returns the folder of the new version.

    Every write makes a new version, and readers take the newest complete one
    (:func:`current_version`). A failed write leaves the table as it was, and nothing is deleted.
    """
    target = _new_version(path)
    df.write.format(fmt).save(target)
    return target


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Replace the catalog table ``name`` by the rows of ``df``, which may read that table itself.

    The rows are written as a new version in ``path``. Then the catalog moves the name, a view, to that version in
    one step: a query sees the old rows or the new ones, and after a failed write still the old ones.
    Earlier versions stay for queries that have begun. With a persistent catalog all applications see the name.
    """
    version = overwrite_table(df, path).replace("`", "``")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{version}`")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a DataFrame reading it back.

    The rows are cached while they are checkpointed, so they are computed once
    (a bare checkpoint computes them twice). The checkpoint files are reliable
    storage: a lost executor does not force the upstream plan to rerun.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
