"""Published tables: catalog names that point to the newest load.

Every load writes its files to a new folder and then points the name to it. A rerun so
replaces the table, never adds to it; queries that still read the folder before keep their
files, which no load deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> DataFrame:
    """Makes ``name`` the Parquet files at ``path`` and returns the table.

    A name that already belongs to another kind of table, whose data would go with it, is refused.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not a published table and stays as it is")
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry; files at a given location stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return spark.table(name)


def publish_split(rows: DataFrame, path: str, rejected: str, tables: dict[str, tuple[int, list[str]]]) -> None:
    """Writes ``rows`` in one pass, a folder for each value of ``rejected``, and points a table to each folder.

    ``tables`` gives every name its value of ``rejected`` and its columns. A value that no row has is an empty table.
    """
    rows.write.mode("error").partitionBy(rejected).parquet(path)
    for name, (value, columns) in tables.items():
        point_table(rows.sparkSession, name, f"{path}/{rejected}={value}", StructType([rows.schema[c] for c in columns]))
