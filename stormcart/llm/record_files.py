"""Files of binary records that all have one size, as a Spark data source.

Each partition becomes one file, named by the number of its first record, with the records one
after another and nothing between them. So the place of every record is known without an index,
and readers begin at any record. Folders are found by path or URI, on any shared file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

SUFFIX = ".records"

#: Bytes read at once.
CHUNK = 4 << 20


@dataclass
class Piece(InputPartition):
    """The records of one file from byte ``skip`` on."""

    path: str
    first: int
    skip: int
    size: int


@dataclass
class Written(WriterCommitMessage):
    """A finished file under its working name, and the name that it gets in the end."""

    working: str | None = None
    final: str | None = None


class RecordWriter(DataSourceArrowWriter):
    """Tasks write files under names of their own; they get their final names when all are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, folder = fs.FileSystem.from_uri(self.path)
        batches = (b for b in iterator if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return Written()
        first = batch.column("number")[0].as_py()
        working = f"{folder}/_{uuid.uuid4().hex}"
        with files.open_output_stream(working) as out:
            while batch is not None:
                out.write(b"".join(batch.column("record").to_pylist()))
                batch = next(batches, None)
        return Written(working, f"{folder}/{first:015d}{SUFFIX}")

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for done in messages:
            if done and done.working:
                files.move(done.working, done.final)

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = fs.FileSystem.from_uri(self.path)
        for done in messages:
            if done and done.working:
                files.delete_file(done.working)


class RecordReader(DataSourceReader):
    def __init__(self, path: str, size: int, start: int):
        self.path, self.size, self.start = path, size, start

    def partitions(self) -> list[Piece]:
        files, folder = fs.FileSystem.from_uri(self.path)
        pieces = []
        for info in files.get_file_info(fs.FileSelector(folder)):
            if info.base_name.endswith(SUFFIX):
                first = int(info.base_name.removesuffix(SUFFIX))
                skip = max(0, self.start - first) * self.size
                if skip < info.size:
                    pieces.append(Piece(info.path, first, skip, self.size))
        return sorted(pieces, key=lambda x: x.first) or [Piece("", 0, 0, self.size)]

    def read(self, partition: Piece) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        number = partition.first + partition.skip // partition.size
        with files.open_input_file(partition.path) as file:
            file.seek(partition.skip)
            while data := file.read(max(1, CHUNK // partition.size) * partition.size):
                records = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(partition.size), len(data) // partition.size, [None, pa.py_buffer(data)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + len(records))), records], names=["number", "record"])
                number += len(records)


class RecordFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "record_files"

    def schema(self) -> str:
        return "number long, record binary"

    def reader(self, schema) -> RecordReader:
        return RecordReader(self.options["path"], int(self.options["size"]), int(self.options["start"]))

    def writer(self, schema, overwrite: bool) -> RecordWriter:
        return RecordWriter(self.options["path"])


def write(records: DataFrame, path: str) -> None:
    """Write records (number, record) into a new folder.

    Each partition must hold consecutive numbers in order.
    """
    files, folder = fs.FileSystem.from_uri(path)
    if files.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    files.create_dir(folder)
    records.sparkSession.dataSource.register(RecordFiles)
    records.write.format(RecordFiles.name()).mode("append").save(path)


def read(spark: SparkSession, path: str, size: int, start: int = 0) -> DataFrame:
    """The records (number, record) of ``size`` bytes each, from number ``start`` on."""
    spark.dataSource.register(RecordFiles)
    return spark.read.format(RecordFiles.name()).options(size=size, start=start).load(path)
