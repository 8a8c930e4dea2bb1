"""Versions of the star tables, each released as a whole.

Layout of a release folder::

    <root>/runs/<run>/gold/<TABLE>   the tables of one run, never changed afterwards
    <root>/releases/<number>         a small file that names the run of a version

A version exists once its file does. The file is moved into place in one step, after all tables
are written and checked, so readers see five tables of one run or the version before.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.operators import star
from stormcart.plans.jobs import Layers, build_silver, run_silver_to_gold
from stormcart.sources.sinks import STAR_TABLE_ORDER, move_new_file, names_in, read_published, write_small_file
from stormcart.sources.tables import RawTables


class FailedChecks(ValueError):
    """The star tables of a run don't fit together."""


def versions(spark: SparkSession, root: str) -> list[int]:
    """The released versions in ascending order; the last is the current one."""
    return sorted(int(name) for name in names_in(spark, os.path.join(root, "releases")))


def _file(root: str, version: int) -> str:
    return os.path.join(root, "releases", f"{version:06d}")


def read_released(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """The five star tables of a version, by default the current one."""
    version = version or versions(spark, root)[-1]
    run = spark.read.text(_file(root, version)).first()["value"]
    gold = Layers(os.path.join(root, "runs", run)).gold
    return {name: read_published(spark, gold, name) for name in STAR_TABLE_ORDER}


def release(spark: SparkSession, root: str, run: str) -> int:
    """Check the star tables of a finished run and make them the next version; return its number.

    Raises FailedChecks, and releases nothing, if keys repeat or don't resolve.
    """
    layers = Layers(os.path.join(root, "runs", run))
    gold = {name: read_published(spark, layers.gold, name) for name in STAR_TABLE_ORDER}
    checks = star.integrity_checks(spark.read.parquet(layers.silver_sales), gold)
    failed = [f"{r.check_name}: {r.failing}" for r in checks.where("failing > 0").collect()]  # of eight checks
    if failed:
        raise FailedChecks(", ".join(failed))
    version = max(versions(spark, root), default=0) + 1
    prepared = os.path.join(layers.root, "released")
    write_small_file(spark, prepared, run)
    move_new_file(spark, prepared, _file(root, version))
    return version


def release_star_tables(spark: SparkSession, raw: RawTables, root: str) -> int:
    """Build silver and the star tables in a new run and release them; return the version."""
    run = uuid.uuid4().hex[:12]
    layers = Layers(os.path.join(root, "runs", run))
    build_silver(spark, raw, layers)
    run_silver_to_gold(spark, layers)
    return release(spark, root, run)


def release_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each table in each version: version, table_name, n_rows, is_current."""
    found = versions(spark, root)
    counts = [
        table.agg(F.count("*").alias("n_rows")).select(
            F.lit(version).alias("version"), F.lit(name).alias("table_name"), "n_rows", F.lit(version == found[-1]).alias("is_current")
        )
        for version in found
        for name, table in read_released(spark, root, version).items()
    ]
    return reduce(DataFrame.unionByName, counts)
