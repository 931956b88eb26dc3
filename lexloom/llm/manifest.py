"""Merkle manifest of a table: a root hash that commits to all rows, plus an inclusion proof for each row.

The rows of each group, such as a source, are the leaves of a tree whose root is the group's *subroot*. The subroots
are the leaves of a top-level tree. Both tiers use `MerkleForest`, so neither a large group nor a large number of
groups is processed by a single task.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.llm.merkle_forest import MerkleForest, compute_root_from_proof
from lexloom.operators.joins import semi_join, skew_join, anti_join
from lexloom.operators.ordering import number_rows
from lexloom.session import materialize, scratch_scope
from lexloom.sources import files
from lexloom.sources.versioned import VersionedFolder

_METADATA_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestLayout:
    """Configuration for building Merkle trees from rows.

    Attributes:
        fields: the columns hashed into each leaf, in order. Other columns are ignored, regardless of their names.
        row_id: the sort key for the leaves of a group, ascending with nulls first. Ties are broken by digest.
        group: the grouping column, with one tree per value. Subroots are sorted by its UTF-8 bytes, nulls first.
        fanout: the maximum number of children per node.
        stride: the interval between stored levels. It does not affect any digest.
    """

    fields: Sequence[str]
    row_id: str = "doc_id"
    group: str = "source"
    fanout: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1:
            raise ValueError(
                "A node needs room for two children, and a stride at least one level."
            )

    @property
    def leaf_rule(self) -> tuple[str, ...]:
        """The columns that determine a row's id, group and leaf digest."""
        return self.row_id, self.group, *self.fields

    def digests(self, rows: DataFrame) -> DataFrame:
        """Return the `tree`, `id` and leaf `digest` of each row."""
        digest = F.sha2(F.concat(*map(_length_prefixed, self.fields)), 256)
        return rows.select(F.col(self.group).cast("string"), self.row_id, digest).toDF(
            "tree", "id", "digest"
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Its `root` is None if the table had no rows."""

    spark: SparkSession
    folder: str
    layout: ManifestLayout
    root: str | None

    @classmethod
    def write(cls, rows: DataFrame, path: str, layout: ManifestLayout) -> Self:
        """Overwrite the manifest at `path` with one built from `rows`. Rows are read once; only digests are shuffled.

        Every row becomes a leaf, including duplicates. Values are hashed in full regardless of length, and null is
        distinct from the empty string. An empty table has no leaves and no root.
        """
        return cls._seal(layout.digests(rows), path, layout)

    @classmethod
    def _seal(cls, digests: DataFrame, path: str, layout: ManifestLayout) -> Self:
        spark = digests.sparkSession
        with scratch_scope(spark), VersionedFolder(spark, path).new_version() as folder:
            group_trees, top_tree = _get_forests(spark, folder, layout)
            group_trees.grow(_with_leaf_positions(digests))
            top_tree.grow(
                _with_leaf_positions(
                    group_trees.roots().selectExpr("'' AS tree", "tree AS id", "digest")
                )
            )
            root = top_tree.roots().agg(F.max("digest")).first()[0]
            files.write_text(
                spark,
                f"{folder}/{_METADATA_FILE}",
                json.dumps({"root": root, "layout": asdict(layout)}),
            )
        return cls(spark, folder, layout, root)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        if (folder := VersionedFolder(spark, path).location()) is None:
            raise FileNotFoundError(f"There is no complete manifest in {path}")
        metadata = json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))
        return cls(
            spark, folder, ManifestLayout(**metadata["layout"]), metadata["root"]
        )

    def revise(
        self,
        path: str,
        rows: DataFrame | None = None,
        withdrawn: DataFrame | None = None,
    ) -> Self:
        """Delete the ids in `withdrawn`, upsert `rows` by id, and write the updated manifest to `path`.

        The result matches calling `write` on the updated table, and `path` may be this manifest's own. All other
        leaves are reused from this manifest, so their source rows are not needed. Ids are matched null-safely, unknown
        ids in `withdrawn` are ignored, and the upsert takes precedence for an id that is in both inputs.
        """
        leaves = self._leaves().select("tree", "id", "digest")
        if withdrawn is not None:
            leaves = anti_join(leaves, self._ids(withdrawn, leaves), ["id"])
        if rows is not None:
            leaves = anti_join(leaves, self._ids(rows, leaves), ["id"]).unionByName(
                self.layout.digests(rows)
            )
        return self._seal(leaves, path, self.layout)

    def changes_since(self, baseline: Self) -> DataFrame:
        """Return each `group` and `id` whose rows differ, with its `change`: 'added', 'removed' or 'changed'.

        Neither source table is needed, and leaves are compared only for groups whose subroots differ. A moved row is
        reported as removed from one group and added to the other. A different duplicate count is reported as changed.
        """
        if self.layout.leaf_rule != baseline.layout.leaf_rule:
            raise ValueError(
                "Manifests can be compared only if their fields, id and group are the same."
            )
        unchanged_groups = (
            self.subroots().intersect(baseline.subroots()).selectExpr("group AS tree")
        )
        current, previous = (
            manifest._leaves().select(
                "tree", "id", "digest", F.lit(is_current).alias("is_now")
            )
            for manifest, is_current in ((self, True), (baseline, False))
        )
        leaves = anti_join(
            current.unionByName(previous), unchanged_groups, ["tree"]
        ).groupBy("tree", "id", "digest")
        counts = leaves.agg(
            F.expr("count_if(is_now) AS now"), F.expr("count_if(NOT is_now) AS before")
        )
        change = """CASE WHEN sum(before) = 0 THEN 'added'
                         WHEN sum(now) = 0 THEN 'removed'
                         WHEN bool_or(now <> before) THEN 'changed' END"""
        return (
            counts.groupBy("tree", "id")
            .agg(F.expr(change))
            .toDF("group", "id", "change")
            .dropna(subset="change")
        )

    def subroots(self) -> DataFrame:
        """Return each `group` with its `subroot`."""
        return (
            _get_forests(self.spark, self.folder, self.layout)[0]
            .roots()
            .toDF("group", "subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each `leaf` with its `id`, `group`, `subroot` and inclusion `proof` up to the root."""
        return self._with_proofs(self._leaves())

    def proofs_of(self, rows: DataFrame) -> DataFrame:
        """Return `proofs` for only the ids in `rows`, for example to answer a rights holder's request.

        Each proof hashes one subtree per stored level; the rest of the manifest is only scanned. Ids are matched
        null-safely. Duplicate ids, unknown ids and other columns are ignored.
        """
        leaves = self._leaves()
        requested = semi_join(leaves, self._ids(rows, leaves), ["id"])
        return self._with_proofs(
            leaves, only=materialize(requested.select("tree", "place"))
        )

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return `proofs` with a `folded_root` recomputed from each leaf's row in `rows`, and a `verified` flag.

        `folded_root` is null if the leaf's id is missing from `rows`. If several rows share the id, an unchanged row
        is used if there is one, otherwise the row with the lowest digest.
        """
        current = materialize(
            self.layout.digests(rows).select("id", "digest").distinct()
        )
        min_digests = current.groupBy("id").agg(F.min("digest").alias("lowest"))
        joined = skew_join(
            self._leaves(),
            current.withColumn("same", F.col("digest")),
            ["id", "digest"],
            "left",
        )
        candidates = skew_join(joined, min_digests, ["id"], "left").withColumn(
            "claimed", F.coalesce("same", "lowest")
        )
        with_proofs = self._with_proofs(candidates.drop("same", "lowest"))
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof("claimed", "proof")
        ).drop("claimed")
        return with_roots.withColumn(
            "verified", F.col("folded_root").eqNullSafe(self.root)
        )

    def unlisted(self, rows: DataFrame) -> DataFrame:
        """Return the `group`, `id` and `leaf` of the `rows` that are not in the manifest, i.e. added or changed."""
        unmatched = skew_join(
            self.layout.digests(rows),
            self._leaves().select("digest").distinct(),
            ["digest"],
            "anti",
        )
        return unmatched.toDF("group", "id", "leaf")

    def _leaves(self) -> DataFrame:
        return _get_forests(self.spark, self.folder, self.layout)[0].leaves()

    def _ids(self, rows: DataFrame, leaves: DataFrame) -> DataFrame:
        return rows.select(
            F.col(self.layout.row_id).cast(leaves.schema["id"].dataType).alias("id")
        )

    def _with_proofs(
        self, leaves: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        group_trees, top_tree = _get_forests(self.spark, self.folder, self.layout)
        subroots = top_tree.leaves()
        requested_subroots = (
            None
            if only is None
            else semi_join(subroots, only.selectExpr("tree AS id"), ["id"])
        )
        subroot_proofs = top_tree.proofs(subroots, only=requested_subroots).selectExpr(
            "id AS tree", "proof"
        )
        leaf_proofs = group_trees.proofs(leaves, subroot_proofs, only)
        return leaf_proofs.drop("place").withColumnsRenamed(
            {"tree": "group", "digest": "leaf", "top": "subroot"}
        )


def _get_forests(
    spark: SparkSession, folder: str, layout: ManifestLayout
) -> list[MerkleForest]:
    """Return the per-group trees and the top-level tree over their subroots."""
    return [
        MerkleForest(spark, f"{folder}/{name}", layout.fanout, layout.stride)
        for name in ("groups", "whole")
    ]


def _length_prefixed(field: str) -> Column:
    """Encode a field as '<byte length>:<value>', or '-' for null, so that concatenated fields are unambiguous."""
    value = F.col(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def _with_leaf_positions(digests: DataFrame) -> DataFrame:
    """Add each leaf's index in its tree (`place`) and the tree's leaf count (`width`)."""
    # Materialize because range partitioning reads its input twice. `copy` lets it split heavily duplicated rows.
    materialized = materialize(
        digests.withColumn("copy", F.monotonically_increasing_id())
    )
    numbered = number_rows(materialized, ["tree", "id", "digest", "copy"], "number")
    extents = numbered.groupBy("tree").agg(
        F.min("number").alias("first"), F.count("*").alias("width")
    )
    return skew_join(numbered, extents, ["tree"]).selectExpr(
        "tree", "number - first AS place", "width", "digest", "id"
    )
