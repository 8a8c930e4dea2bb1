"""Readers round-trip the delivered tables through CSV and text files; sinks publish."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stormcart.plans.jobs import Layers, build_silver, silver_from_files
from stormcart.sources import readers, sinks
from stormcart.sources.readers import EXACT_TEXT
from stormcart.sources.tables import DeliveredFiles, RawTables
from tests.compare import assert_same_rows


def same(a, b):
    assert_same_rows(a.columns, a.collect(), b.columns, [tuple(r) for r in b.collect()])


def test_header_csv_keeps_padded_names(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "gazetteer")
    (
        raw.gazetteer_raw.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    same(readers.read_gazetteer_csv(spark, path), raw.gazetteer)


def test_positional_csv_names_and_types_columns(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "weather")
    raw.weather.write.option("header", False).csv(path)
    got = readers.read_csv_positional(spark, path)
    assert [f.dataType.simpleString() for f in got.schema.fields][:4] == ["string", "int", "string", "int"]
    same(got, raw.weather)
    assert got.where(F.col("obs_time").startswith("0")).count() == raw.weather.where(F.col("obs_time").startswith("0")).count()


def test_fixed_width_text_file(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="txt-"), "stations")
    raw.station_lines.write.text(path)
    same(readers.read_fixed_width(spark, path), raw.stations)


def test_delivered_files_give_the_rows_of_the_tables(spark, data_root, tmp_path):
    """Silver from CSV, text and Parquet files equals silver from Parquet tables, repeats and nulls included."""
    folder = f"{data_root}/odd"
    raw = RawTables.load(spark, folder)
    odd_names = [(" a, \"b\"\r\nx ", 1.0), ("", 2.0), (None, 3.0), ("\\", None), ("é  è", 4.0), ("\n", 5.0)]
    extra = spark.createDataFrame(odd_names, "city string, lat double").selectExpr("city", "lat", "lat as lng")
    gazetteer = raw.gazetteer_raw.unionByName(extra, allowMissingColumns=True)
    files = DeliveredFiles(*(str(tmp_path / x) for x in ("sales", "weather", "stations", "gazetteer")))
    raw.sales.write.parquet(files.sales)
    with pytest.raises(FileNotFoundError, match="weather.*stations.*gazetteer"):
        silver_from_files(spark, files, Layers(str(tmp_path / "layers")))
    assert not (tmp_path / "layers").exists()
    raw.weather.write.options(**EXACT_TEXT).csv(files.weather)
    raw.station_lines.write.text(files.stations)
    gazetteer.write.options(**EXACT_TEXT).csv(files.gazetteer, header=True)
    ordered = lambda frame: sorted((tuple(r) for r in frame.collect()), key=repr)
    read = RawTables.from_files(spark, files)
    assert ordered(read.gazetteer_raw) == ordered(gazetteer)
    assert ordered(read.stations) == ordered(raw.stations)
    silver = silver_from_files(spark, files, Layers(str(tmp_path / "layers")))
    whole = Layers(str(tmp_path / "whole"))
    build_silver(spark, raw, whole)
    assert ordered(silver.drop("transc_id")) == ordered(spark.read.parquet(whole.silver_sales).drop("transc_id"))
    assert silver.select("transc_id").distinct().count() == silver.count() > 1000
