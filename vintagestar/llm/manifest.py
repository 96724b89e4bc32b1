"""A Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each.

The rows of each group, in order, are the leaves of the group's tree. Up to 16 consecutive nodes
have one parent, whose digest is taken over theirs; a tree ends in its subroot, and the subroots
form a tree of their own, which ends in the root. A row's *witness* is what it takes to compute the
root from its leaf: for each level, the digests left and right of the node on the way up.

Witnesses grow while nodes are appended. A new node joins the open run of its subtree and has an
empty witness; when the run is complete, its members are the siblings that each other's witnesses
lack, and the run's digest is appended one level higher, where the same happens again. Trees are
cut into aligned blocks of 256 leaves, which Spark appends side by side. Each block ends in one digest, and
these are appended in blocks of 256 in turn, until one is left of each tree. On the way back every
witness is completed by that of its block, so no task ever sees more than a block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagestar.llm.tables import saved, sized
from vintagestar.operators.numbering import number_rows

FAN_OUT = 16
BLOCK_LEVELS = 2
BLOCK = FAN_OUT**BLOCK_LEVELS

_WITNESS = T.ArrayType(T.StructType().add("left", T.StringType()).add("right", T.StringType()))
_WITNESS_ARROW = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values as text: ``-`` for null, else the length in bytes, a colon, the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_from(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with its witness; a changed leaf leads to another root."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(witness: Column) -> Column:
    """SHA-256 over all sibling digests of a witness, level by level, each from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def append_nodes(digests: list[str], levels: int | None) -> tuple[list[list[dict]], str]:
    """Appends nodes one by one; returns their witnesses and the digest of the subtree they form.

    The subtree has as many levels as asked for, or as many as it takes to reach a single node.
    """
    if levels is None:
        levels = 0
        while FAN_OUT**levels < len(digests):
            levels += 1
    witnesses: list[list[dict]] = [[] for _ in digests]
    open_runs: list[list[tuple[str, list[int]]]] = [[] for _ in range(levels + 1)]

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        nodes = [digest for digest, _ in run]
        for k, (_, leaves) in enumerate(run):
            siblings = {"left": "".join(nodes[:k]), "right": "".join(nodes[k + 1 :])}
            for leaf in leaves:
                witnesses[leaf].append(siblings)
        parent = hashlib.sha256("".join(nodes).encode()).hexdigest()
        append(level + 1, parent, [leaf for _, leaves in run for leaf in leaves])

    def append(level: int, digest: str, leaves: list[int]) -> None:
        open_runs[level].append((digest, leaves))
        if level < levels and len(open_runs[level]) == FAN_OUT:
            complete(level)

    for k, digest in enumerate(digests):
        append(0, digest, [k])
    for level in range(levels):
        if open_runs[level]:
            complete(level)
    return witnesses, open_runs[levels][0][0]


def _append_block(block: pa.Table) -> tuple[pa.Table, list[list[dict]], str]:
    block = block.sort_by("at")
    whole_tree = block["nodes"][0].as_py() <= BLOCK
    return block, *append_nodes(block["digest"].to_pylist(), None if whole_tree else BLOCK_LEVELS)


def _block_digest(block: pa.Table) -> pa.Table:
    block, _, digest = _append_block(block)
    first = block.slice(0, 1)
    nodes = -(-first["nodes"][0].as_py() // BLOCK)
    return pa.table({"tree": first["tree"], "at": first["block"], "nodes": [nodes], "digest": [digest]})


def _complete_witnesses(block: pa.Table, above: pa.Table) -> pa.Table:
    """Witnesses within a block, each continued by the witness of the block itself."""
    block, witnesses, _ = _append_block(block)
    rest = above["witness"][0].as_py()
    out = block.drop_columns(["block", "nodes"]).append_column("witness", pa.array([w + rest for w in witnesses], _WITNESS_ARROW))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([above[name][0].as_py()] * len(block), pa.string()))
    return out


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / BLOCK))


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the digests of their blocks, the digests of these in blocks, and so on to one for each tree."""
    layers = [nodes]
    while len(layers) == 1 or layers[-1].where("nodes > 1").limit(1).count():
        blocks = _in_blocks(layers[-1].select("tree", "at", "nodes", "digest")).groupBy("tree", "block")
        layers.append(saved(blocks.applyInArrow(_block_digest, "tree bigint, at bigint, nodes bigint, digest string"), "manifest-nodes"))
    return layers


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first layer with whole witnesses, which grow from ``above`` (of each tree's last node) downwards."""
    for nodes in reversed(layers[:-1]):
        blocks = above.select("tree", F.col("at").alias("block"), "witness", "subroot", "root").groupBy("tree", "block")
        schema = T.StructType([f for f in nodes.schema if f.name != "nodes"])
        for name, kind in (("witness", _WITNESS), ("subroot", T.StringType()), ("root", T.StringType())):
            schema = schema.add(name, kind)
        above = _in_blocks(nodes).groupBy("tree", "block").cogroup(blocks).applyInArrow(_complete_witnesses, schema)
        if nodes is not layers[0]:
            above = saved(above, "manifest-witnesses")
    return above


def dataset_manifest(rows: DataFrame) -> DataFrame:
    """Every row with its witness, its group's subroot and the root of all.

    ``rows`` has columns ``doc_id``, ``source`` (the group) and ``leaf`` (see ``row_digest``). Leaves ascend by
    doc_id, null first; rows equal in it by leaf, so that repeated rows change places with themselves only.
    Groups ascend by UTF-8 bytes, null first. Every row is a leaf of its own, repeated or not. Other columns
    stay as they are, except that ``witness``, ``subroot`` and ``root`` are replaced. An empty table gives an
    empty result.
    """
    kept = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    narrow = rows.select("source", "doc_id", "leaf", F.struct(*kept).alias("carried"))
    numbered = number_rows(narrow, ["source", "doc_id", "leaf"], name="number")
    trees = saved(numbered.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("nodes")), "manifest-trees")
    trees = sized(trees.withColumnRenamed("source", "group"))
    leaves = numbered.join(trees, F.col("source").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("at"), "nodes", F.col("leaf").alias("digest"), "carried"
    )
    layers = _layers(saved(leaves, "manifest-leaves"))
    grown = _descend(layers, _root_witnesses(layers[-1]))
    return grown.select(*[F.col("carried")[c].alias(c) for c in kept], "witness", "subroot", "root")


def _root_witnesses(subroots: DataFrame) -> DataFrame:
    """The witness of every group's subroot in the tree of all subroots."""
    nodes = number_rows(subroots.select("tree", "digest"), ["tree"], name="number").select(
        F.lit(0).cast("bigint").alias("tree"),
        (F.col("number") - 1).alias("at"),
        F.lit(subroots.count()).cast("bigint").alias("nodes"),
        "digest",
        F.col("tree").alias("group_tree"),
    )
    layers = _layers(saved(nodes, "manifest-groups"))
    none = F.array().cast(_WITNESS).alias("witness")
    top = layers[-1].select("tree", "at", none, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    grown = _descend(layers, top)
    return saved(
        grown.select(F.col("group_tree").alias("tree"), F.lit(0).cast("bigint").alias("at"), "witness", F.col("digest").alias("subroot"), "root"),
        "manifest-root",
    )
