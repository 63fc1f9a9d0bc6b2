"""A dataset manifest: one digest for the whole dataset, and for each row a proof that it belongs.

Rows are the leaves of Merkle trees, one tree for each group, and the groups' roots are the
leaves of a last tree, whose root stands for the dataset. Whoever holds that root can check a
single row with its proof, the digests that stand beside the row's path to the root.

Proofs are built by pointer jumping. Each node first learns the proof to the ancestor ``STEP``
levels above it, from its own block of 2^STEP neighbours. Then the table is joined with itself
again and again: a node takes over its ancestor's proof and now sees twice as far, so that even a
tree over 10^12 rows needs three joins. No join brings more than one row to a node. Towards
ancestors with many descendants, copies of these few ancestors are spread over many keys. Numbering
the rows takes one range sort and a table with a row for each sorted partition. So one group may
hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.storage import run_dir
from .components import stored

#: Levels that are built at once, from blocks of 2^STEP nodes.
STEP = 5
#: Copies of an ancestor that more than 2^(2 * STEP) nodes look for.
COPIES = 64

#: Digests that stand before and after a node in its run, level by level; empty where there is none.
PROOF = "array<struct<before: binary, after: binary>>"


def digest(text: Column) -> Column:
    """SHA-256 as lower-case hex text."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _hex(node: Column) -> Column:
    return F.lower(F.hex(node))


def _parent(*nodes: Column) -> Column:
    """Digest (binary) of the hex texts of a run of nodes."""
    return F.unhex(digest(F.concat(*map(_hex, nodes))))


def folded(leaf: Column, proof: Column) -> Column:
    """The root (hex text) that a leaf (hex text) and its proof lead to."""
    return _hex(F.aggregate(proof, F.unhex(leaf), lambda node, step: _parent(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all digests that a proof holds, in order."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"]))), ""))


def _numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (_tree, _order, _tie, ...) with _at, the place in the tree, and _size, the tree's leaves."""
    sort = ["_tree", "_order", "_tie"]
    ordered = leaves.repartitionByRange(*sort).sortWithinPartitions(*sort).drop("_order", "_tie")
    # These ids count up within a partition, from its number * 2^33.
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/ordered")
    part = F.shiftright("_row", 33)
    runs = ordered.groupBy("_tree", part.alias("part")).agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("_tree")  # one row for each partition that the tree reaches into
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("_tree").alias("tree"), "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("_size"))
    same = F.col("_tree").eqNullSafe(F.col("tree")) & (part == F.col("part"))
    return ordered.join(runs, same).withColumn("_at", F.col("_row") + F.col("shift")).drop("tree", "part", "shift", "_row")


def _levels(nodes: Column, levels: Column) -> Column:
    """The digests of a block of nodes, then those of each of the ``levels`` above them."""

    def above(below: Column) -> Column:
        lefts = F.filter(below, lambda _, i: i % 2 == 0)
        return F.transform(lefts, lambda left, i: _parent(left, F.coalesce(F.get(below, 2 * i + 1), F.lit(b""))))

    kind = "array<array<binary>>"
    grow = lambda found, _: F.concat(found, F.array(above(F.element_at(found, -1)))).cast(kind)
    return F.aggregate(F.array_repeat(F.lit(0), levels.cast("int")), F.array(nodes).cast(kind), grow)


def _beside(level: Column, height: Column, place: Column) -> Column:
    """The other digests in the run of the node at ``place``, seen ``height`` levels above it."""
    at, none = F.call_function("shiftright", place, height), F.lit(b"")
    before = F.when(at % 2 == 1, F.get(level, at - 1)).otherwise(none)
    after = F.when(at % 2 == 0, F.coalesce(F.get(level, at + 1), none)).otherwise(none)
    return F.struct(before.alias("before"), after.alias("after"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_tree, _left: levels above them, _at, _node, and maybe _leaf) with _proof and _reached.

    The proof leads to the ancestor above the node's block, or to the root if that comes first;
    _reached is that ancestor's digest.
    """
    own = F.struct("_at", *(c for c in nodes.columns if c not in ("_tree", "_left", "_at")))
    in_order = F.array_sort(F.collect_list(own), lambda a, b: (a["_at"] - b["_at"]).cast("int"))
    blocks = nodes.groupBy("_tree", "_left", F.shiftright("_at", STEP).alias("block")).agg(in_order.alias("nodes"))
    blocks = blocks.withColumn("levels", _levels(F.col("nodes._node"), F.least("_left", F.lit(STEP))))
    passed = F.slice("levels", 1, F.size("levels") - 1)
    each = blocks.select("_tree", "_left", "levels", passed.alias("passed"), F.posexplode("nodes").alias("place", "own"))
    proof = F.transform("passed", lambda level, height: _beside(level, height, F.col("place")))
    return each.select("_tree", "_left", "own.*", proof.cast(PROOF).alias("_proof"), F.element_at("levels", -1)[0].alias("_reached"))


def _copied(few: DataFrame, copies: int) -> DataFrame:
    return few.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def _jumped(lower: DataFrame, upper: DataFrame, levels: int) -> DataFrame:
    """``lower`` nodes with the proofs of their ancestors, ``levels`` above them, put behind their own."""
    copies = COPIES if levels > 2 * STEP else 1
    found = upper.select(*(F.col(f"_{c}").alias(c) for c in ("tree", "at", "proof", "reached")))
    same = F.col("_tree").eqNullSafe(F.col("tree")) & (F.shiftright("_at", levels) == F.col("at"))
    joined = lower.join(_copied(found, copies), same & (F.col("_at") % copies == F.col("copy")), "left")
    proof = F.concat("_proof", F.coalesce("proof", F.array().cast(PROOF)))
    return joined.withColumn("_proof", proof).withColumn("_reached", F.coalesce("reached", "_reached")).select(*lower.columns)


def tree_proofs(leaves: DataFrame, tree: str, order: list[str], leaf: str) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves, and the roots of their trees (_tree, _reached).

    The first table holds _tree, _leaf (the whole row of ``leaves``), _proof and _reached (the root).
    ``leaf`` names the column with the digests (hex text), ``tree`` the one that tells the trees
    apart (null is a tree of its own) and ``order`` those that put a tree's leaves in order, nulls
    first. Every two consecutive nodes become their common digest, a last one without a partner that
    of itself alone, until one is left; a single leaf is its own root. Leaves that are equal in
    ``order`` follow by their digest, so that equal tables have equal roots.
    """
    folder = run_dir(leaves.sparkSession, "merkle_manifest")
    columns = {
        "_tree": F.col(tree),
        "_order": F.struct(*order, leaf),
        "_tie": F.monotonically_increasing_id(),  # parts large groups of equal rows
        "_node": F.coalesce(F.unhex(leaf), F.lit(b"")),
        "_leaf": F.struct(*leaves.columns),
    }
    numbered = _numbered(stored(leaves.select(*(c.alias(n) for n, c in columns.items())), f"{folder}/leaves"), folder)
    height = F.when(F.col("_size") > 1, F.length(F.bin(F.col("_size") - 1))).otherwise(0)
    nodes, tiers = numbered.withColumn("_left", height).drop("_size"), []
    while not tiers or not nodes.isEmpty():
        tier = stored(_climbed(nodes), f"{folder}/tier-{len(tiers)}")
        tiers.append(tier)
        firsts = tier.where((F.col("_left") > STEP) & (F.col("_at") % 2**STEP == 0))
        nodes = firsts.select("_tree", (F.col("_left") - STEP).alias("_left"), F.shiftright("_at", STEP).alias("_at"), F.col("_reached").alias("_node"))
    roots = [t.where((F.col("_left") <= STEP) & (F.col("_at") == 0)).select("_tree", "_reached") for t in tiers]
    levels = STEP
    while len(tiers) > 1:
        pairs = [tiers[i : i + 2] for i in range(0, len(tiers), 2)]
        tiers = [_jumped(*pair, levels) if len(pair) == 2 else pair[0] for pair in pairs]
        if len(tiers) > 1:
            tiers = [stored(t, f"{folder}/jump-{levels}-{i}") for i, t in enumerate(tiers)]
        levels *= 2
    all_roots = roots[0]
    for more in roots[1:]:
        all_roots = all_roots.unionByName(more)
    return tiers[0].select("_tree", "_leaf", "_proof", "_reached"), all_roots


def manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with subroot (of their group), root (of the dataset) and proof (from leaf to root).

    Each group of rows is a tree, as ``tree_proofs`` builds it; the groups' subroots, ordered by
    group with null first, are the leaves of the last one. Other columns are kept, but for any of
    these three names. Repeated rows and rows without an id each have a leaf of their own, a null
    digest counts as an empty one, and an empty table has an empty manifest.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows, roots = tree_proofs(leaves, group, order, leaf)
    groups = roots.select(F.col("_tree").alias("group"), F.lower(F.hex("_reached")).alias("subroot"), F.lit(0).alias("dataset"))
    top, _ = tree_proofs(groups, "dataset", ["group"], "subroot")
    top = top.select("_leaf.group", F.col("_reached").alias("top"), F.col("_proof").alias("path"))
    copy = F.pmod(F.xxhash64(F.col(f"_leaf.{leaf}")), F.lit(COPIES))  # a group may hold most rows
    joined = rows.join(_copied(top, COPIES), F.col("_tree").eqNullSafe(F.col("group")) & (copy == F.col("copy")))
    return joined.select("_leaf.*", _hex(F.col("_reached")).alias("subroot"), _hex(F.col("top")).alias("root"), F.concat("_proof", "path").alias("proof"))


def verified(rows: DataFrame, claimed: str) -> DataFrame:
    """Rows of a manifest with folded_root, where the digest in ``claimed`` leads, and verified: is it the root?"""
    root = folded(F.col(claimed), F.col("proof"))
    return rows.withColumn("folded_root", root).withColumn("verified", F.col("folded_root") == F.col("root"))
