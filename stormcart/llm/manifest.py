"""A Merkle manifest of a corpus: digests that prove which documents belong to it.

Every document is a leaf. Three consecutive nodes have one parent, first within each source,
then across sources, up to a single root. A node is stored under its own digest with the
digests of its children. A leaf's proof is found by descent: from the root, the digits of the
leaf's place choose a child at each node, and the children not chosen are the proof.

Nodes are kept in segments of SEGMENT_LEVELS levels, and one task handles a segment at once,
so even a source with very many documents takes only a few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormcart.llm.rows import BROADCAST_ENTRIES, numbered
from stormcart.llm.runs import runs
from stormcart.session import materialize

BRANCHES = 3

#: Levels of nodes that one task folds or descends; a segment has BRANCHES**SEGMENT_LEVELS nodes below it.
SEGMENT_LEVELS = 7

PATH = "array<struct<left:string,right:string>>"
_DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: Column) -> Column:
    """The lowercase hex SHA-256 of values that cannot run into one another.

    A null counts as ``-``; any other value as its length in bytes, ``:`` and the value.
    """
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run.left, node, run.right), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf's up to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run.left, run.right)), ""), 256)


def _height(leaves: int) -> int:
    levels = 0
    while BRANCHES**levels < leaves:
        levels += 1
    return levels


def _segment(layer: int) -> Column:
    """The place of the first leaf below a node's segment."""
    width = BRANCHES ** (SEGMENT_LEVELS * (layer + 1))
    return F.col("tree") + F.floor((F.col("at") - F.col("tree")) / width) * width


def _fold_segments(layer: int):
    """The records below each segment's top, then one row without children for the top itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "segment"):
            tree, leaves, segment = (table.column(x)[0].as_py() for x in ("tree", "leaves", "segment"))
            nodes, names, records = table.column("digest").to_pylist(), [], []
            for _ in range(min(SEGMENT_LEVELS, _height(leaves) - SEGMENT_LEVELS * layer)):
                records += (children := [nodes[k : k + BRANCHES] for k in range(0, len(nodes), BRANCHES)])
                names += (nodes := [sha256("".join(x).encode()).hexdigest() for x in children])
            names, records = [*names, nodes[0]], [*records, None]
            same = lambda x, size=len(names): pa.array([x] * size)
            yield pa.RecordBatch.from_arrays(
                [same(tree), same(leaves), same(segment), same(nodes[0]), pa.array(names), pa.array(records, type=pa.list_(pa.string()))],
                names=["tree", "leaves", "at", "top", "digest", "children"],
            )

    return run


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Records and roots of trees with at most ``most`` leaves (tree, leaves, at, digest).

    A tree is named by the place of its first leaf. Returns the records (top, digest,
    children), by the digest of their segment's top, and each tree's root (tree, leaves, digest).
    """
    found = []
    for layer in range(_layers(most)):
        upper = nodes if layer == 0 else nodes.where(F.col("leaves") > BRANCHES ** (SEGMENT_LEVELS * layer))
        folded = materialize(
            upper.withColumn("segment", _segment(layer))
            .repartition("segment")
            .sortWithinPartitions("segment", "at")
            .mapInArrow(_fold_segments(layer), "tree long, leaves long, at long, top string, digest string, children array<string>"),
            "manifest-segments",
        )
        found.append(folded)
        nodes = folded.where("children is null").select("tree", "leaves", "at", "digest")
    records, roots = None, None
    for layer, folded in enumerate(found):
        own = folded.where("children is not null").select("top", "digest", "children")
        records = own if records is None else records.union(own)
        done = folded.where("children is null").where(F.col("leaves") <= BRANCHES ** (SEGMENT_LEVELS * (layer + 1)))
        done = done.select("tree", "leaves", "digest")
        roots = done if roots is None else roots.union(done)
    return records, roots


def _layers(leaves: int) -> int:
    return max(1, -(-_height(leaves) // SEGMENT_LEVELS))


def _descend_segments(layer: int):
    """Go from each segment's top to the nodes asked for, and note the children passed by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = BRANCHES ** (SEGMENT_LEVELS * layer)
        for table in runs(batches, "segment"):
            kinds = table.column("kind").to_numpy()
            asked = table.slice(int((kinds < 2).sum()))
            if not len(asked):
                continue
            tree, leaves, subroot, top = (table.column(x)[0].as_py() for x in ("tree", "leaves", "subroot", "digest"))
            above = table.column("path")[0].as_py()
            records = table.slice(1, int((kinds == 1).sum()))
            children = dict(zip(records.column("digest").to_pylist(), records.column("children").to_pylist(), strict=True))
            levels = max(0, min(SEGMENT_LEVELS, _height(leaves) - SEGMENT_LEVELS * layer))
            steps = [BRANCHES**k for k in reversed(range(levels))]
            begun, nodes, paths = table.column("segment")[0].as_py(), [], []
            for at in asked.column("at").to_pylist():
                node, passed, place = top, [], (at - begun) // width
                for step in steps:
                    digit = place // step % BRANCHES
                    below = children[node]
                    passed.append({"left": "".join(below[:digit]), "right": "".join(below[digit + 1 :])})
                    node = below[digit]
                nodes.append(node)
                paths.append(passed[::-1] + above)
            same = lambda x, kind, size=len(asked): pa.array([x] * size, type=kind)
            yield pa.RecordBatch.from_arrays(
                [
                    same(tree, pa.int64()), same(leaves, pa.int64()), same(subroot, pa.string()),
                    asked.column("at").combine_chunks(), pa.array(nodes, type=pa.string()),
                    pa.array(paths, type=pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
                    asked.column("row").combine_chunks(),
                ],
                names=["tree", "leaves", "subroot", "at", "digest", "path", "row"],
            )

    return run


def _descend(records: DataFrame, tops: DataFrame, asked: DataFrame, most: int) -> DataFrame:
    """Paths of the leaves asked for (tree, at, row), below roots with paths of their own.

    ``tops`` has tree, leaves, subroot, at (= tree), digest and path. Segments are found by
    their top's digest, so only those on the way to a leaf asked for are read.
    """
    layers = _layers(most)
    row_type = asked.schema["row"].dataType
    empty = lambda name, kind: F.lit(None).cast(kind).alias(name)
    for layer in reversed(range(layers)):
        wanted = asked.select(_segment(layer).alias("segment"), "at", "row")
        if layer:
            wanted = asked.select(_segment(layer).alias("segment"), _segment(layer - 1).alias("at")).distinct().select("segment", "at", empty("row", row_type))
        tops = tops.select(F.col("at").alias("segment"), "tree", "leaves", "subroot", "digest", "path")
        stored = records.join(tops.select("segment", F.col("digest").alias("top")), "top")
        none = (empty("tree", "long"), empty("leaves", "long"), empty("subroot", "string"))
        rows = (
            tops.select("segment", F.lit(0).alias("kind"), empty("at", "long"), "tree", "leaves", "subroot", "digest", empty("children", "array<string>"), "path", empty("row", row_type))
            .union(stored.select("segment", F.lit(1), F.lit(None), *none, "digest", "children", F.lit(None), F.lit(None)))
            .union(wanted.select("segment", F.lit(2), "at", *none, F.lit(None), F.lit(None), F.lit(None), "row"))
        )
        schema = T.StructType.fromDDL(f"tree long, leaves long, subroot string, at long, digest string, path {PATH}").add("row", row_type)
        tops = rows.repartition("segment").sortWithinPartitions("segment", "kind", "at").mapInArrow(_descend_segments(layer), schema)
        if layer:
            tops = materialize(tops, "manifest-paths")
    return tops


@dataclass
class Manifest:
    """A corpus's digests: its root, its sources' roots, its records, and its leaves with their places."""

    root: str | None
    leaves: DataFrame  # the given rows, with tree, leaves (in the tree) and at
    records: DataFrame  # top (of the segment), digest, children
    sources: DataFrame  # tree, leaves, subroot, at, digest and the path from the subroot to the root
    most: int  # leaves of the largest source


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the manifest of leaves (source, doc_id, leaf); other columns are kept with them.

    Leaves ascend by doc_id within a source, nulls first, then by digest; sources ascend by
    their UTF-8 bytes, null first. Repeated rows are leaves of their own. An empty table has no
    root.
    """
    placed = numbered(materialize(leaves, "leaves"), "source", "doc_id", "leaf")
    sources = placed.groupBy("source").agg(F.min("at").alias("tree"), F.count("*").alias("leaves"))
    sources = materialize(sources, "manifest-sources")
    count, most = sources.agg(F.count("*"), F.max("leaves")).first()
    its = sources.select(F.col("source").alias("its_source"), "tree", "leaves")
    its = F.broadcast(its) if count <= BROADCAST_ENTRIES else its
    placed = placed.join(its, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
    records, roots = _grow(placed.select("tree", "leaves", "at", F.col("leaf").alias("digest")), most or 1)
    # The sources' roots are the leaves of one more tree.
    upper = numbered(materialize(roots.select(F.col("tree").alias("source_tree"), F.col("leaves").alias("source_leaves"), "digest"), "subroots"), "source_tree")
    upper = upper.withColumns({"tree": F.lit(0).cast("long"), "leaves": F.lit(count).cast("long")})
    upper_records, root = _grow(upper.select("tree", "leaves", "at", "digest"), count)
    row = F.struct("source_tree", "source_leaves").alias("row")
    top = root.select("tree", "leaves", F.lit(None).cast("string").alias("subroot"), F.lit(0).cast("long").alias("at"), "digest", F.array().cast(PATH).alias("path"))
    paths = _descend(upper_records, top, upper.select("tree", "at", row), count)
    paths = paths.select(
        F.col("row.source_tree").alias("tree"), F.col("row.source_leaves").alias("leaves"),
        F.col("digest").alias("subroot"), F.col("row.source_tree").alias("at"), "digest", "path",
    )
    found = root.select("digest").first()
    # Equal nodes are stored once.
    stored = records.repartition("top").dropDuplicates(["top", "digest"])
    return Manifest(found and found[0], placed, materialize(stored, "manifest-records"), materialize(paths, "manifest-source-paths"), most or 1)


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """The proofs of some or all of ``manifest.leaves``.

    Returns their columns, subroot, and path: for each level from the leaf to the root, the
    siblings to the left and right, joined.
    """
    inner = ("tree", "leaves", "at")
    columns = [x for x in leaves.columns if x not in inner]
    asked = leaves.select("tree", "at", F.struct(*columns).alias("row"))
    return _descend(manifest.records, manifest.sources, asked, manifest.most).select("row.*", "subroot", "path")


def verify_documents(documents: DataFrame, found_text: str = "found_text") -> DataFrame:
    """Prove each document's record, and check the text that a copy holds against the root.

    ``documents`` has doc_id, source, lang, n_chars and text as recorded, and the copy's text
    in the column ``found_text``. Nulls are values of their own, so a text that became null or
    empty is noticed. Other columns are ignored, and repeated rows are proved one by one.

    Returns for each row doc_id, leaf, subroot, root, proof_sha256 (of all siblings), all as
    recorded, folded_root (that the copy's leaf leads to) and verified (whether that is the root).
    """
    recorded = [F.col(x) for x in _DOCUMENT]
    leaves = documents.select("doc_id", "source", digest(*recorded).alias("leaf"), digest(*recorded[:-1], F.col(found_text)).alias("found"))
    manifest = build_manifest(leaves)
    root = F.lit(manifest.root).cast("string")
    proved = prove(manifest, manifest.leaves).select(
        "doc_id", "leaf", "subroot", root.alias("root"), path_digest(F.col("path")).alias("proof_sha256"), fold(F.col("found"), F.col("path")).alias("folded_root")
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
