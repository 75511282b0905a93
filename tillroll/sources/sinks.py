"""File and catalog sinks, each with the matching reader for a round trip.

Writers take an explicit output path and use Spark's DataFrame writers, so they work
the same on a local folder or on shared cluster storage. By default a writer refuses a
path that already exists; replacing or appending is the caller's explicit choice.
Readers always declare the schema instead of inferring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class FormatUnavailableError(RuntimeError):
    """A requested file format has no data source installed in this Spark deployment."""


def write_csv(
    df: DataFrame, path: str, files: int, header: bool = True, mode: str = "error", **options: str
) -> None:
    """CSV with a header in exactly ``files`` parts (a round-robin shuffle into that many partitions).

    ``options`` pass CSV writer settings through, such as ``compression``,
    ``dateFormat``, ``timestampFormat`` or ``ignoreLeadingWhiteSpace``.
    """
    df.repartition(files).write.mode(mode).option("header", header).options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType, header: bool = True, **options: str) -> DataFrame:
    """CSV files read with a declared schema; ``header`` says whether each file starts with one."""
    return spark.read.schema(schema).option("header", header).options(**options).csv(path)


def write_gzip_text(df: DataFrame, path: str, columns: Sequence[str], sep: str = "\t", mode: str = "error") -> None:
    """One gzip text file of ``columns`` joined by ``sep``.

    Everything funnels through one task, so this is meant for small results such as
    reports, never for whole tables.
    """
    lines = df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value"))
    lines.coalesce(1).write.mode(mode).option("compression", "gzip").text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` column, one row per line."""
    return spark.read.text(path)


def write_text_parts(df: DataFrame, path: str, columns: Sequence[str], parts: int, sep: str = ",", mode: str = "error") -> None:
    """Delimited text lines in ``parts`` files."""
    lines = df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value"))
    lines.repartition(parts).write.mode(mode).text(path)


def write_partitioned_parquet(df: DataFrame, path: str, by: Sequence[str], mode: str = "error", compression: str = "snappy") -> None:
    """Parquet with one folder per value of ``by``; readers filtering on ``by`` skip other folders."""
    df.write.mode(mode).option("compression", compression).partitionBy(*by).parquet(path)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """A Hadoop SequenceFile of (key, value) text pairs.

    SequenceFiles are only reachable through the RDD API; this is the one place the
    library leaves the DataFrame API.
    """
    pairs = df.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """A SequenceFile of text pairs as a two-column DataFrame."""
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(pairs, f"`{key}` string, `{value}` string")


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "error", **options: str) -> None:
    """Writes ``df`` in a named format (parquet, orc, json, csv, avro, ...).

    Raises :class:`FormatUnavailableError` naming the format when no data source for it
    is installed, rather than silently writing something else.
    """
    try:
        df.write.mode(mode).options(**options).format(fmt).save(path)
    except AnalysisException as err:
        text = str(err)
        if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text:
            raise FormatUnavailableError(
                f"the '{fmt}' file format is not available in this Spark deployment "
                f"(its data source package is not installed); cannot write {path}"
            ) from err
        raise


def read_format(spark: SparkSession, path: str, fmt: str, schema: str | StructType, **options: str) -> DataFrame:
    """Files of a named format read with a declared schema."""
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def save_as_table(df: DataFrame, table: str, path: str, partition_by: Sequence[str] = (), mode: str = "error") -> None:
    """Saves a catalog table whose files live at ``path`` (an external table; no metastore service needed)."""
    writer = df.write.mode(mode).format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Inserts rows into an existing table; columns match by position, not by name."""
    df.write.insertInto(table, overwrite=overwrite)


def file_count(df: DataFrame) -> DataFrame:
    """One row, one column ``files``: how many distinct files the rows of ``df`` were read from."""
    return df.select(F.input_file_name().alias("_f")).agg(F.count_distinct("_f").alias("files"))


def save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int, mode: str = "error") -> None:
    """Saves a catalog table hash-bucketed and sorted on ``key``, one file per bucket.

    Rows are first hash-partitioned on ``key`` into ``buckets`` tasks, the same hash the
    bucketed writer uses, so each task writes exactly one bucket's file. Two tables
    bucketed the same way on their join key join without shuffling either side: the
    planner reads matching buckets together.
    """
    (
        df.repartition(buckets, key)
        .write.mode(mode)
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table)
    )
