"""Distributed Merkle trees that store only every `stride`-th level.

The nodes between two stored levels form aligned subtrees of `fanout ** stride` nodes each. Each subtree fits in one
row, and its internal nodes are recomputed on demand: bottom-up to build the next stored level, and top-down to find
each node's siblings. A tree of any size is therefore distributed across the cluster, at one shuffle per stored level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.operators.joins import semi_join, skew_join
from lexloom.sources import files

# One step per level, from leaf to root: the concatenated digests of the node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleForest:
    """A collection of Merkle trees under `path`, with one Parquet table for every `stride`-th level.

    Each node has a `tree` name, a zero-based index in its level (`place`), that level's `width`, and a hex `digest`.
    Until one node remains, every `fanout` consecutive nodes are hashed into a parent; the last group may be smaller.
    """

    spark: SparkSession
    path: str
    fanout: int
    stride: int

    def grow(self, leaves: DataFrame) -> None:
        """Write the `leaves`, including any extra columns, and build the levels above until every tree has a root."""
        nodes, level = self._store(leaves, 0), 0
        max_width = nodes.agg(F.max("width")).first()[0] or 0
        while level == 0 or max_width > self.fanout**level:
            subtree_roots = self._with_interior(
                self._subtrees(nodes.select("tree", "place", "width", "digest"))
            ).selectExpr(
                "tree",
                "place",
                f"(width - 1) div {self._span} + 1 AS width",
                f"level_{self.stride}[0] AS digest",
            )
            level += self.stride
            nodes = self._store(subtree_roots, level)

    def stored_levels(self) -> list[int]:
        return sorted(
            int(name.removeprefix("level-"))
            for name in files.list_names(self.spark, self.path)
        )

    def leaves(self) -> DataFrame:
        return self._read(0)

    def roots(self) -> DataFrame:
        """Return each `tree` with its root `digest`. A shallow tree's root is repeated on all higher stored levels."""
        return self._read(self.stored_levels()[-1]).select("tree", "digest")

    def proofs(
        self,
        leaves: DataFrame,
        root_proofs: DataFrame | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Add the inclusion `proof` and root digest (`top`) to the stored `leaves`, preserving any extra columns.

        `root_proofs` holds a `proof` for the root of each `tree`, which is appended to its leaves' proofs. Only one
        proof per subtree is shuffled; per-leaf proofs are built in the final stage. `only` restricts the result to the
        leaves with the given `tree` and `place`, and skips hashing subtrees that are not on their paths to the root.
        """
        roots = self.roots().selectExpr("tree", "0L AS place", "digest AS top")
        paths = (
            skew_join(roots, root_proofs, ["tree"])
            if root_proofs
            else roots.withColumn("proof", F.array().cast(PROOF_TYPE))
        )
        for level in reversed(self.stored_levels()[:-1]):
            nodes = self._read(level) if level else leaves
            subtrees = self._subtrees(
                nodes if only is None else self._around_paths(only, nodes, level)
            )
            joined = skew_join(
                subtrees,
                paths.select("tree", "place", "top", "proof"),
                ["tree", "place"],
            )
            members = self._with_interior(joined).select(
                "*", F.posexplode("members").alias("at", "member")
            )
            paths = members.select(
                "tree",
                "member.*",
                "top",
                F.concat(self._steps(), "proof").alias("proof"),
            )
        return paths if only is None else semi_join(paths, only, ["tree", "place"])

    @property
    def _span(self) -> int:
        return self.fanout**self.stride

    def _around_paths(
        self, leaves: DataFrame, nodes: DataFrame, level: int
    ) -> DataFrame:
        """Filter a level's `nodes` to those in the same subtree as one of the `leaves` or its ancestor."""
        required_subtrees = leaves.selectExpr(
            "tree", f"place div {self.fanout**level * self._span} AS subtree"
        )
        keyed_nodes = nodes.selectExpr("*", f"place div {self._span} AS subtree")
        return semi_join(keyed_nodes, required_subtrees, ["tree", "subtree"]).drop(
            "subtree"
        )

    def _subtrees(self, nodes: DataFrame) -> DataFrame:
        """Group nodes into one row per aligned subtree, with its root's `place` and its `members` in order."""
        member = F.struct("place", *nodes.drop("tree", "place", "width").columns)
        subtrees = nodes.groupBy(
            "tree", "width", F.expr(f"place div {self._span}").alias("subtree")
        )
        return subtrees.agg(
            F.sort_array(F.collect_list(member)).alias("members")
        ).withColumnRenamed("subtree", "place")

    def _with_interior(self, subtrees: DataFrame) -> DataFrame:
        """Add the digest arrays `level_0` to `level_<stride>`. Hashing stops at the root of the full tree."""
        subtrees = subtrees.withColumn("level_0", F.col("members.digest"))
        for height in range(self.stride):
            child_col = f"level_{height}"
            parents = f"""transform(sequence(1, size({child_col}), {self.fanout}),
                first -> sha2(concat_ws('', slice({child_col}, first, {self.fanout})), 256))"""
            level = F.expr(f"IF(width > {self.fanout**height}, {parents}, {child_col})")
            subtrees = subtrees.withColumn(f"level_{height + 1}", level)
        return subtrees

    def _steps(self) -> Column:
        """Build the proof steps from the member at index `at` to the root of its subtree."""
        steps = []
        for height in range(self.stride):
            node_index = f"int(at div {self.fanout**height})"
            num_left = f"{node_index} % {self.fanout}"
            left = f"slice(level_{height}, {node_index} - {num_left} + 1, {num_left})"
            right = f"slice(level_{height}, {node_index} + 2, {self.fanout - 1} - {num_left})"
            steps.append(
                f"named_struct('left', concat_ws('', {left}), 'right', concat_ws('', {right}))"
            )
        num_steps = " + ".join(
            f"int(width > {self.fanout**height})" for height in range(self.stride)
        )
        return F.expr(f"slice(array({', '.join(steps)}), 1, {num_steps})")

    def _store(self, nodes: DataFrame, level: int) -> DataFrame:
        nodes.write.parquet(f"{self.path}/level-{level}", compression="zstd")
        return self.spark.read.schema(nodes.schema).parquet(
            f"{self.path}/level-{level}"
        )

    def _read(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/level-{level}")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. Returns null for a null leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, concatenated level by level from left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        ),
        256,
    )
