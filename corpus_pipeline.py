"""A training corpus from raw documents: filter, deduplicate, decontaminate, tokenise.

Each stage takes the documents that the one before kept, and all but the last return
documents with the same columns. Stages are written to the shared folder in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcart.llm.decontamination import find_benchmark_items
from stormcart.llm.lines import remove_similar_lines
from stormcart.llm.rows import read_table, tokenizer_file, with_row_numbers, without_ids
from stormcart.llm.sentencepiece import MODEL, encode_texts
from stormcart.llm.simhash import simhash_groups
from stormcart.llm.toxicity import fit_severity, without_toxic
from stormcart.session import materialize

#: A column that tells the rows of a table apart while a stage decides.
ROW = "_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones rejects."""
    return without_toxic(docs, fit_severity(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and count the characters anew."""
    return remove_similar_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Repeated rows are duplicates as well. Where ids are missing or repeat, the first row in
    the table's own order stays. Documents without words form one group.
    """
    rows = with_row_numbers(docs, "doc_id", ROW)
    groups = simhash_groups(rows.select(F.col(ROW).alias("doc_id"), "text"))
    return without_ids(rows, groups.where("doc_id != component_id").select("doc_id"), ROW).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark, whatever their ids."""
    rows = with_row_numbers(docs, "doc_id", ROW)
    found = find_benchmark_items(rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return without_ids(rows, found.select("doc_id"), ROW).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, tokenizer_file(MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
