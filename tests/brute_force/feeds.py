"""Expected catalogue contents after incremental ingestion of law pages, reassembling all laws after every batch."""

from copy import copy
from itertools import accumulate, product

from tests.brute_force.crawl import LAW_SCOPES, TABLE_FIELDS, Crawl
from tests.brute_force.values import (
    FILE_KEY,
    RELATION_KEY,
    compact_laws,
    get_latest_by_key,
    select_columns,
)

# Table name -> (source table of saved rows, function that assembles rows from pages, compaction function).
_TABLES = {
    "law_info": (
        "law_records",
        Crawl.assemble_law_records,
        lambda rows: compact_laws(rows, "order"),
    ),
    "law_relation": (
        "law_relations",
        Crawl.assemble_law_relations,
        lambda rows: get_latest_by_key(rows, RELATION_KEY, "order"),
    ),
    "law_file": (
        "law_files",
        Crawl.assemble_law_files,
        lambda rows: get_latest_by_key(rows, FILE_KEY, "order"),
    ),
}


def compute_expected_snapshots(folder, batches):
    """Return snapshots by (scope, table) after ingesting `batches` (sets of fetch ids) and flushing incomplete laws."""
    full_crawl = Crawl(folder)
    steps = list(_steps(full_crawl, batches))
    snapshots = {}
    for scope, (name, (source_table, assemble, compact)) in product(
        LAW_SCOPES, _TABLES.items()
    ):
        history = [
            row | {"order": (0, row["row_seq"], 0)}
            for row in full_crawl.saved[source_table]
        ]
        for step_no, (crawl, merged_laws) in enumerate(steps, start=1):
            for row in assemble(crawl):
                if row["item_id"] and (
                    fetches := merged_laws.get(
                        (row["scope"], row.get("doc_url") or row["url"])
                    )
                ):
                    history.append(
                        row | {"order": (step_no, max(fetches), row.get("pos", 0))}
                    )
        compacted = sorted(
            compact([row for row in history if row["scope"] == scope]),
            key=lambda row: row["order"],
        )
        snapshots[scope, name] = [
            select_columns(row, TABLE_FIELDS[name])
            | ({} if name == "law_info" else {"id": row_number})
            for row_number, row in enumerate(compacted, start=1)
        ]
    return snapshots


def _steps(full_crawl, batches):
    """Yield the crawl so far and the fetches of each law to merge, once per batch and once for the final flush."""
    for batch, ingested_ids in zip(batches, accumulate(batches, set.union)):
        crawl, laws = copy(full_crawl), {}
        kinds = ("law_fulltext", "law_properties", "law_related")
        crawl.fetches = {
            kind: [f for f in full_crawl.fetches[kind] if f["fetch_id"] in ingested_ids]
            for kind in kinds
        }
        for fetch in (fetch for kind in kinds for fetch in crawl.fetches[kind]):
            laws.setdefault((fetch["scope"], fetch["doc_url"]), {})[
                fetch["fetch_id"]
            ] = fetch
        yield crawl, {
            key: fetches
            for key, fetches in laws.items()
            if _has_all_tabs(fetches.values()) and batch & fetches.keys()
        }
    yield crawl, {
        key: fetches
        for key, fetches in laws.items()
        if not _has_all_tabs(fetches.values())
    }


def _has_all_tabs(fetches):
    kinds = {fetch["page_kind"] for fetch in fetches}
    has_related_tab = any(
        f["page"].tabs()["has_related"]
        for f in fetches
        if f["page_kind"] != "law_related"
    )
    return {"law_fulltext", "law_properties"} <= kinds and (
        "law_related" in kinds or not has_related_tab
    )
