"""Merkle manifest of a table: a root hash that commits to every row, and a short inclusion proof per row.

All digests are lower-case hex SHA-256 and are concatenated as hex strings. Each row is a *leaf*. Within a
group, leaves are sorted by key, and every ``fan_out`` consecutive nodes are hashed into a parent (the last
parent may have fewer children) until one node remains: the group's *subroot*. The subroots, sorted by
group, are combined into the *root* in the same way.

A node's rank, written in base ``fan_out``, is its path in the tree. Nodes are shuffled once into blocks
of consecutive ranks. Each block is aggregated one digit at a time, and every parent keeps its children
as nested structs. The block roots are the nodes of the next, much smaller tier. Each block then
receives the proof of its root and is exploded to produce the proofs of its leaves, without a join.
Leaf proofs are never shuffled, and a group of any size is only ever held in memory as blocks.

Edge cases: null hashes differently from the empty string, and texts are never truncated. Null groups
and keys sort first. Every row is a leaf, including duplicates, and rows with the same key are ordered
by digest. An empty table has no root and gives an empty result. Other columns are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.frames import temp_column_name
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.ranking import with_exclusive_cumsum
from ratewright.runtime.scratch import discard, materialize
from ratewright.runtime.session import session_settings

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<before: string, after: string>>"
# Sort-based aggregation streams each level into the next, so a task holds only one block at a time.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


@dataclass(frozen=True)
class MerkleTreeShape:
    """The number of children per node and the maximum nodes per block. Block size does not affect results."""

    fan_out: int = 2
    block_nodes: int = 512

    def __post_init__(self):
        if not 2 <= self.fan_out <= self.block_nodes:
            raise ValueError(
                "A node needs two children at least, and a block must hold them"
            )

    def levels(self, n_nodes: int) -> int:
        """Return the number of tree levels to aggregate in a tier whose largest group has ``n_nodes`` nodes."""
        levels = 1
        while (
            self.fan_out**levels < n_nodes
            and self.fan_out ** (levels + 1) <= self.block_nodes
        ):
            levels += 1
        return levels


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row's values, each encoded as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    texts = [F.col(name).cast("string") for name in columns]
    fields = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in fields]), 256)


def build_manifest(
    df: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    key: str = "doc_id",
    group: str = "lang",
    keep: Sequence[Column | str] = (),
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return each row's key, group, ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The ``keep`` columns should be narrow. A proof has one step per level from the leaf to the root,
    holding the digests of the siblings ``before`` and ``after`` the node.
    """
    row = F.struct(key, group, *keep)
    tiebreaker = F.monotonically_increasing_id()
    leaves = materialize(
        df.select(group, row, leaf_digest(columns), tiebreaker).toDF(
            "group", "row", "digest", "tie"
        )
    )
    max_group_size, n_groups = (
        leaves.groupBy("group")
        .count()
        .agg(F.zeroifnull(F.max("count")), F.count("*"))
        .first()
    )
    ranked = with_exclusive_cumsum(
        leaves, [F.col("row")[key], "digest", "tie"], {"rank": F.lit(1)}, by=["group"]
    )
    discard(leaves)

    def build_root_proof(root: DataFrame) -> DataFrame:
        return root.select(
            "group",
            "rank",
            F.col("digest").alias("root"),
            F.array().cast(_PROOF_TYPE).alias("proof"),
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        nodes = with_exclusive_cumsum(
            subroots.selectExpr("0 AS group", "group AS row", "digest"),
            ["row"],
            {"rank": F.lit(1)},
        )
        subroot_proofs = _with_proofs(nodes, n_groups, shape, build_root_proof)
        return subroot_proofs.selectExpr(
            "row AS group", "0L AS rank", "digest AS subroot", "root", "proof"
        )

    leaf_proofs = _with_proofs(
        ranked.drop("tie"), max_group_size, shape, build_subroot_proofs
    )
    return leaf_proofs.select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    leaf_col = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof,
        leaf_col,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _combine_digests(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


def audit_copy(
    df: DataFrame, copy_columns: Sequence[str], columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Build the manifest of ``columns``, adding ``folded_root`` and ``verified`` for each row's ``copy_columns``."""
    manifest = build_manifest(
        df, columns, keep=[leaf_digest(copy_columns).alias("copy_leaf")]
    )
    recomputed = manifest.withColumn(
        "folded_root", root_from_proof("copy_leaf", "proof")
    )
    return recomputed.withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_rows(
    df: DataFrame, manifest: DataFrame, root: str, columns: Sequence[str] = LEAF_COLUMNS
) -> DataFrame:
    """Add ``verified``: whether a stored manifest proves the row's inclusion in the table with the trusted ``root``.

    The manifest need not be trusted, and ``df`` may be any subset of the table.
    """
    join_key = temp_column_name()
    # Verify proofs before the join, so that only the digests of valid leaves are shuffled.
    valid_leaves = (
        manifest.where(root_from_proof("leaf", "proof") == root)
        .select(F.col("leaf").alias(join_key))
        .distinct()
    )
    hashed = df.drop("verified").withColumn(join_key, leaf_digest(columns))
    joined = lookup_join(
        hashed, materialize(valid_leaves.withColumn("verified", F.lit(True))), join_key
    )
    return joined.withColumn("verified", F.isnotnull("verified")).drop(join_key)


def _with_proofs(
    nodes: DataFrame,
    max_group_size: int,
    shape: MerkleTreeShape,
    build_group_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``proof`` to ``(group, rank, digest, row)`` nodes, with at most ``max_group_size`` nodes per group.

    ``build_group_proofs`` takes each group's root and returns its proof and any columns to propagate to the leaves.
    """
    levels = shape.levels(max_group_size)
    with session_settings(nodes.sparkSession, _SORT_AGGREGATE_CONF):
        blocks = materialize(_aggregate_levels(nodes, levels, shape.fan_out))
    block_roots = blocks.selectExpr("group", "rank", "digest", "0 AS row")
    max_blocks = -(-max_group_size // shape.fan_out**levels)
    block_proofs = (
        build_group_proofs(block_roots)
        if max_blocks <= 1
        else _with_proofs(block_roots, max_blocks, shape, build_group_proofs).drop(
            "digest", "row"
        )
    )
    combined = union_by_name([blocks, block_proofs])
    first_non_nulls = [
        F.first(name, ignorenulls=True).alias(name)
        for name in combined.drop("group", "rank").columns
    ]
    return _explode_levels(
        combined.groupBy("group", "rank").agg(*first_non_nulls), levels, shape.fan_out
    )


def _aggregate_levels(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Aggregate each block into one node whose ``row`` is the array of its children, nested down to the input nodes."""
    digits = {
        f"digit_{n}": F.expr(f"int(rank div {fan_out**n} % {fan_out})")
        for n in reversed(range(levels))
    }
    nodes = nodes.withColumns(
        {**digits, "rank": F.expr(f"rank div {fan_out**levels}")}
    ).repartition("group", "rank")
    keys = ["rank", *digits]
    for _ in range(levels):
        child = F.struct(F.col(keys.pop()).alias("digit"), "digest", "row")
        parents = nodes.groupBy("group", *keys).agg(
            F.sort_array(F.collect_list(child)).alias("row")
        )
        # If the first parent has only one child, that child is the group's root and is not hashed again.
        is_group_root = (F.size("row") == 1) & (sum(map(F.col, keys)) == 0)
        nodes = parents.withColumn(
            "digest",
            F.when(is_group_root, F.col("row.digest")[0]).otherwise(
                _combine_digests("row.digest")
            ),
        )
    return nodes


def _explode_levels(nodes: DataFrame, levels: int, fan_out: int) -> DataFrame:
    """Explode nodes nested ``levels`` deep, prepending each node's proof steps to its block's ``proof``."""
    digests = F.col("row.digest")
    rank = F.col("rank")
    proof = F.col("proof")
    is_group_root = (F.size("row") == 1) & (rank == 0)

    def build_child_node(child: Column, index: Column) -> Column:
        before = F.slice(digests, 1, index)
        after = F.slice(digests, index + 2, fan_out)
        step = F.struct(
            F.array_join(before, "").alias("before"),
            F.array_join(after, "").alias("after"),
        )
        child_proof = F.when(is_group_root, proof).otherwise(
            F.concat(F.array(step), proof)
        )
        fields = {
            "rank": rank * fan_out + index,
            "digest": child["digest"],
            "row": child["row"],
            "proof": child_proof,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    passthrough_columns = nodes.drop("rank", "digest", "row", "proof").columns
    children = F.inline(F.transform("row", build_child_node))
    for _ in range(levels):
        nodes = nodes.select(*passthrough_columns, children)
    return nodes


def _combine_digests(digests: Column | str) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)
