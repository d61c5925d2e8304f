"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it is included.

Rows are ranked within their group, and a rank's binary digits tell its way up the tree. A block
holds the nodes that differ in the last ``DIGITS`` digits only. Within a block one digit column after
another is grouped away, each time hashing two nodes and nesting them in their parent. The block ends as a single
row, from which a transform hands every node its siblings on the way down and an explode returns the leaves
with their proofs, without a join. Blocks are the nodes of the next tier and get the
rest of their way there, so no row ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.tables import materialize, table

#: Binary digits of a rank within a block.
DIGITS = 8
NOTHING = "cast(array() as array<struct<before: string, after: string>>)"


def field_text(value: Column) -> Column:
    """``-`` for null, else the length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's fields; no two different rows give the same input."""
    return F.sha2(F.concat(*map(field_text, values)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``grp`` from 0 in ``rank`` by ``order``, and count them in ``n``.

    Rows are cut into ranges that are counted first, so a group of any size is numbered in parallel.
    """
    cut = rows.repartitionByRange("grp", *order).withColumn("range", F.spark_partition_id())
    cut = materialize(cut, "ranges", compression="zstd")
    group = Window.partitionBy("grp")
    ranges = cut.groupBy("grp", "range").agg(F.count(F.lit(1)).alias("size")).select(
        F.col("grp").alias("__grp"),
        F.col("range").alias("__range"),
        (F.sum("size").over(group.orderBy("range")) - F.col("size")).alias("__before"),
        F.sum("size").over(group).alias("n"),
    )
    within = F.row_number().over(Window.partitionBy("grp", "range").orderBy(*order)) - 1
    joined = cut.withColumn("__within", within).join(
        ranges, F.col("grp").eqNullSafe(F.col("__grp")) & (F.col("range") == F.col("__range"))
    )
    return joined.withColumn("rank", F.col("__before") + F.col("__within")).drop("range", "__within", "__before", "__grp", "__range")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row for each block: ``grp, block, n, node``; ``n`` counts the group's blocks."""
    digits = [f"d{i}" for i in range(DIGITS)]
    rows = nodes.select(
        "grp",
        F.shiftright("rank", DIGITS).alias("block"),
        "n",
        *(F.shiftright("rank", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)),
        F.struct("hash", "leaf").alias("node"),
    ).repartition("grp", "block")
    for i, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "node")))
        rows = rows.groupBy("grp", "block", "n", *digits[i + 1 :]).agg(children.alias("children"))
        joined = F.sha2(F.array_join(F.col("children.node.hash"), ""), 256)
        # A group's last node goes up as it is.
        hashed = F.when(F.col("n") > 1, joined).otherwise(F.col("children")[0]["node"]["hash"])
        rows = rows.withColumns({"node": F.struct(hashed.alias("hash"), "children"), "n": F.expr("(n + 1) div 2")}).drop("children")
    return rows


def _hand_down(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks with their way to the root: ``grp, leaf, root, proof``."""
    nodes = "array(struct(node, proof))"
    for _ in range(DIGITS):
        siblings = (
            "struct(if(i = 1, x.node.children[0].node.hash, '') as before,"
            " if(i = 0 and size(x.node.children) = 2, x.node.children[1].node.hash, '') as after)"
        )
        # At the top of a small tree nothing is hashed, so there is no step to prove.
        step = f"if(x.node.hash = x.node.children[0].node.hash, {NOTHING}, array({siblings}))"
        below = f"transform(x.node.children, (c, i) -> struct(c.node as node, concat({step}, x.proof) as proof))"
        nodes = f"flatten(transform({nodes}, x -> {below}))"
    return blocks.select("grp", "root", F.explode(F.expr(nodes)).alias("x")).select("grp", "x.node.leaf", "root", "x.proof")


def prove(nodes: DataFrame) -> DataFrame:
    """``grp, leaf, root, proof`` of each node, given ``grp, rank, n, hash, leaf``.

    Two nodes that follow one another make up their parent; a last one without a partner is hashed alone.
    ``proof`` lists, from the bottom up, the siblings' digests ``before`` and ``after`` the node.
    """
    blocks = materialize(_roll_up(nodes), "blocks", compression="zstd")
    if blocks.where("n > 1").isEmpty():
        return _hand_down(blocks.withColumns({"root": F.col("node.hash"), "proof": F.expr(NOTHING)}))
    above = prove(blocks.select("grp", F.col("block").alias("rank"), "n", F.col("node.hash").alias("hash"), F.struct("block").alias("leaf")))
    above = above.select(F.col("grp").alias("__grp"), F.col("leaf.block").alias("__block"), "root", "proof")
    return _hand_down(blocks.join(above, F.col("grp").eqNullSafe(F.col("__grp")) & (F.col("block") == F.col("__block"))))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def build_manifest(
    rows: DataFrame, fields: list[str], key: str, group: str, carried: dict[str, Column] | None = None
) -> DataFrame:
    """The leaf digest of each row, and the proof that the dataset's root covers it.

    ``fields`` are hashed in the order given. Rows of a ``group`` form a subtree in the order of ``key``, and the
    subtrees' roots the tree above it in the order of ``group``; null comes first. Returns ``key``, ``leaf``,
    ``subroot``, ``root``, ``proof`` and the ``carried`` columns. Nulls are values like others, and repeated
    rows are leaves of their own.
    """
    column = lambda name: F.col(f"`{name}`")
    leaves = rows.select(
        column(group).cast("string").alias("grp"),
        column(key).alias("key"),
        leaf_digest(*map(column, fields)).alias("hash"),
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.lit(0).alias("__none"), *(c.alias(n) for n, c in (carried or {}).items())).alias("carried"),
    )
    leaves = materialize(leaves, "leaves", compression="zstd")
    leaves = ranked(leaves, ["key", "hash", "row"]).withColumn("leaf", F.struct("key", F.col("hash").alias("leaf"), "carried"))
    proved = materialize(prove(leaves), "proofs", compression="zstd")

    subroots = proved.groupBy("grp").agg(F.any_value("root").alias("hash")).withColumn("name", F.struct("grp")).withColumn("grp", F.lit(0))
    tops = prove(ranked(subroots, ["name"]).withColumn("leaf", F.col("name"))).select(
        F.col("leaf.grp").alias("__grp"), F.col("root").alias("__root"), F.col("proof").alias("__rest")
    )
    return proved.join(tops, F.col("grp").eqNullSafe(F.col("__grp"))).select(
        F.col("leaf.key").alias(key),
        "leaf.leaf",
        F.col("root").alias("subroot"),
        F.col("__root").alias("root"),
        F.concat("proof", "__rest").alias("proof"),
        *(F.col(f"leaf.carried.`{name}`") for name in carried or {}),
    )


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the documents, and whether each row passes verification.

    To show that changes are found, one row in seven is presented with a wrong ``n_chars``.
    """
    docs = table(spark, base_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    presented = leaf_digest(*(F.when(altered, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in FIELDS))
    proofs = build_manifest(docs, FIELDS, "doc_id", "lang", {"presented": presented})
    siblings = F.array_join(F.flatten(F.transform("proof", lambda s: F.array(s["before"], s["after"]))), "")
    result = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("presented"), F.col("proof")).alias("folded_root")
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
