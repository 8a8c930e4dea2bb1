"""Writers: Parquet layers and warehouse publication.

Writes are whole-table replacements (``mode("overwrite")``), so rerunning a job on
unchanged input leaves the same tables. Publication writes dimensions before the
fact so a reader never sees fact keys without their dimension rows; across five
tables it is not atomic, and a failure midway leaves older tables to be replaced by
the retry.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Order in which the star tables are published: every dimension before the fact.
STAR_TABLE_ORDER = ("DIM_DATE", "DIM_PRODUCT", "DIM_SUPERMARKET", "DIM_STATION", "FACT_SALES")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the file system that the path names."""
    found, files = _file_system(spark, path)
    return files.exists(found)


def _file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, on the file system that the path names; none if it doesn't exist."""
    found, files = _file_system(spark, folder)
    return [x.getPath().getName() for x in files.listStatus(found)] if files.exists(found) else []


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file with a short ASCII text."""
    found, files = _file_system(spark, path)
    out = files.create(found, False)
    out.writeBytes(text)
    out.close()


def move_new_file(spark: SparkSession, path: str, target: str) -> None:
    """Move a file in one step to a name that no file has yet."""
    found, files = _file_system(spark, path)
    new, _ = _file_system(spark, target)
    files.mkdirs(new.getParent())
    if files.exists(new) or not files.rename(found, new):
        raise FileExistsError(target)


def replace_partitions(df: DataFrame, path: str, column: str, values: DataFrame) -> None:
    """Replace some partitions of the Parquet dataset at ``path``; other partitions keep their files.

    ``values`` has the partitions to replace in one column, few enough for the driver (dates,
    say), and ``df``, which must not read from ``path``, has all their rows. A partition left
    without rows becomes empty. Rows of a value are written by few tasks, a very common one's
    by more.
    """
    rows = df.hint("rebalance", column)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    gone = values.toDF(column).join(df.select(column).distinct(), column, "left_anti")
    for row in gone.select(F.col(column).cast("string")).collect():
        folder = os.path.join(path, f"{column}={row[0]}")
        if path_exists(df.sparkSession, folder):
            df.drop(column).limit(0).write.mode("overwrite").parquet(folder)


def publish_tables(
    tables: Mapping[str, DataFrame],
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    location: str | None = None,
    order: tuple[str, ...] = STAR_TABLE_ORDER,
) -> list[str]:
    """Overwrite each named table in ``order``; returns the names written.

    * ``format="parquet"`` (or any file format): one folder per table under ``location``.
    * ``format="catalog"``: ``saveAsTable`` into the session catalog.
    * any other data source (``"jdbc"``, a warehouse connector): ``option("dbtable", name)``
      plus the caller's ``options`` (URL, credentials), written with ``save()``.
    """
    written = []
    names = [n for n in order if n in tables] + [n for n in tables if n not in order]
    for name in names:
        writer = tables[name].write.mode("overwrite")
        if format == "catalog":
            writer.saveAsTable(name)
        elif format in ("parquet", "orc", "json", "csv"):
            if location is None:
                raise ValueError("a file format needs a location")
            writer.format(format).options(**(options or {})).save(os.path.join(location, name))
        else:
            writer.format(format).options(**(options or {})).option("dbtable", name).save()
        written.append(name)
    return written


def read_published(spark: SparkSession, location: str, name: str, format: str = "parquet") -> DataFrame:
    return spark.read.format(format).load(os.path.join(location, name))
