"""Loading the retail tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables folder.
Reading goes through ``spark.read.parquet`` so that column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders that materialize wrote inside the innermost release_work_tables block.
_work_tables: ContextVar[list[str] | None] = ContextVar("work_tables", default=None)


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a tables folder: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or the one set on
    the SparkContext), which on a cluster lives on shared storage that every executor
    can reach. A machine-local temporary folder would not survive executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "tillroll needs a shared folder for its outputs: set spark.checkpoint.dir "
            "(or call sparkContext.setCheckpointDir) before running file-writing jobs"
        )
    return base.rstrip("/")


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder.

    Outputs are read back lazily, so the folder must outlive the call that made it;
    each call gets its own folder and never reuses or clears an existing one.
    """
    return f"{shared_work_dir(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder under the shared work folder and returns the written table.

    Used for a side table computed from a large input (a histogram, per-group
    statistics) that is then both measured and joined: the input is read once, the
    measurement reads only the written files' metadata, and the lineage of everything
    built on it starts at the written table, so a lost executor does not recompute it.
    The files stay, since results read them lazily, unless :func:`release_work_tables` encloses the call.
    """
    path = fresh_output_dir(df.sparkSession, label)
    if (written := _work_tables.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def release_work_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Deletes, at the end of a ``with`` block, the tables that :func:`materialize` wrote in it.

    Results built in the block read those tables, so write or collect them before it ends.
    Only folders written in this block go; tables written elsewhere, published ones included,
    stay. Yields the list of folders.
    """
    written: list[str] = []
    token = _work_tables.set(written)
    try:
        yield written
    finally:
        _work_tables.reset(token)
        for folder in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
