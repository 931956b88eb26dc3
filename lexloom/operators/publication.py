"""Combine the snapshots of several scopes into one published table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexloom.model import Table
from lexloom.operators.joins import skew_join, union_all
from lexloom.operators.ordering import number_rows


def combine_scopes(snapshots: Mapping[str, DataFrame], table: Table) -> DataFrame:
    """Union the compacted snapshots in order, adding each row's source `scope`.

    A row is dropped if a later scope has the same publication key. Ids run from 1 to N across the whole table.
    Snapshots are already deduplicated and numbered, so only scopes that may have lost rows are sorted again.
    The last and largest scope just has its ids offset, and only its keys are shuffled.
    """
    scopes = list(snapshots)
    scope_dfs, id_offset = [], 0
    for index, scope in enumerate(scopes):
        df, later_scopes = snapshots[scope], scopes[index + 1 :]
        if table.publication_key and later_scopes:
            later_keys = union_all(
                snapshots[later].select(*table.publication_key)
                for later in later_scopes
            )
            df = skew_join(df, later_keys, table.publication_key, "anti")
            if table.numbered:
                df = number_rows(df, ["id"], "id")
        if table.numbered:
            df = df.withColumn("id", F.col("id") + id_offset)
            id_offset += df.count() if later_scopes else 0
        scope_dfs.append(df.withColumn("scope", F.lit(scope)))
    return union_all(scope_dfs)
