"""Reference results for all jobs that parse pages. Each public method is named after the query that it models."""

from collections import Counter, defaultdict
from functools import cached_property
from itertools import groupby

from tests.brute_force.markup import LAW_LABELS, Page
from tests.brute_force.values import (
    DETAIL_FIELDS,
    DIRECTIVE_FIELDS,
    FILE_KEY,
    LAW_FIELDS,
    RELATION_KEY,
    compact_laws,
    fold,
    get_latest_by_key,
    is_missing,
    select_columns,
    extract_query_id,
    extract_region,
)
from tests.support import read_rows

LAW_SCOPES = ("central", "local")
SCOPES = (*LAW_SCOPES, "directive")
LISTING_KEY = ["scope", "region_code"]
TABLE_FIELDS = {
    "law_info": LAW_FIELDS,
    "law_relation": [*RELATION_KEY, "new_doc_code"],
    "law_file": [*FILE_KEY, "region_id", "doc_code"],
    "directive_info": DIRECTIVE_FIELDS,
}


def _count_pages(doc_count, page_size):
    return -(-doc_count // page_size)


def _plan_pages(doc_count, page_size):
    return [
        {
            "page_no": page,
            "chunk_no": _count_pages(page, 10),
            "closes_chunk": page % 10 == 0 or remaining <= page_size,
        }
        | {"expected_docs": min(page_size, remaining)}
        for page, remaining in enumerate(range(doc_count, 0, -page_size), start=1)
    ]


def _find_page_gaps(expected, completed, fetched):
    gaps = (
        list(group)
        for is_completed, group in groupby(expected, completed.__contains__)
        if not is_completed
    )
    return [
        {"first_page": pages[0], "last_page": pages[-1], "page_count": len(pages)}
        | {"fetched_pages": len(fetched.intersection(pages))}
        for pages in gaps
    ]


def _get_listing_key(row):
    return row["scope"], row["region_code"]


def _to_union_row(table_name, row_number, row):
    """Project a row onto the union schema of all four tables, filling missing columns with nulls."""
    null_row = {field: None for fields in TABLE_FIELDS.values() for field in fields}
    row_id = row_number if table_name in ("law_relation", "law_file") else None
    return (
        null_row
        | select_columns(row, TABLE_FIELDS[table_name])
        | {"table_name": table_name, "id": row_id}
    )


class Crawl:
    def __init__(self, folder):
        table_names = "law_records law_relations law_files directive_records failed_urls crawl_runs".split()
        self.saved = {name: read_rows(folder, name) for name in table_names}
        self.fetches = defaultdict(list)
        for name in ("listing_pages", "law_pages", "directive_pages"):
            for fetch in sorted(
                read_rows(folder, name), key=lambda row: row["fetch_id"]
            ):
                self.fetches[fetch.get("page_kind", "directive")].append(
                    fetch | {"page": Page(fetch)}
                )

    def _each(self, kind, parse, columns):
        return [
            select_columns(f, ["fetch_id", *columns]) | parsed
            for f in self.fetches[kind]
            if (parsed := parse(f["page"]))
        ]

    def _items(self, kind, parse, columns):
        return [
            select_columns(fetch, ["fetch_id", *columns])
            | {"pos": pos}
            | (item if isinstance(item, dict) else {"url": item})
            for fetch in self.fetches[kind]
            for pos, item in enumerate(parse(fetch["page"]), start=1)
        ]

    def _saved(self, table_name, scope):
        return [
            row
            for row in self.saved[table_name]
            if row.get("scope", "directive") == scope
        ]

    def extract_regions(self):
        return self._items("home", Page.regions, [])

    def extract_law_links(self):
        return self._law_links

    @cached_property
    def _law_links(self):
        return self._items("law_list", Page.law_links, [*LISTING_KEY, "page_no"])

    def extract_directive_links(self):
        return self._items("directive_list", Page.directive_links, ["page_no"])

    def extract_pager_links(self):
        return self._items("directive_list", Page.pager, ["page_no"])

    def extract_relations(self):
        return self._items("law_related", Page.relations, ["doc_url"])

    def extract_attachments(self):
        kinds = ("law_fulltext", "law_properties")
        return [
            row
            for kind in kinds
            for row in self._items(kind, Page.attachments, ["doc_url"])
        ]

    def resolve_law_tabs(self):
        return self._each("law_fulltext", Page.tabs, ["doc_url"])

    def extract_law_properties(self):
        return self._each("law_properties", Page.properties, ["doc_url"])

    def extract_law_fallback(self):
        return self._each("law_fulltext", Page.fallback, ["doc_url"])

    def extract_directive_info(self):
        return self._each("directive", Page.directive, [])

    def law_listing_totals(self):
        parsed_totals = [
            select_columns(fetch, [*LISTING_KEY, "fetch_id"])
            | {"total_docs": total, "total_pages": _count_pages(total, 30)}
            for fetch in self.fetches["law_list"]
            if fetch["page_no"] == 1 and fetch["region_code"] is not None
            if (total := fetch["page"].law_total()) is not None
        ]
        return get_latest_by_key(parsed_totals, LISTING_KEY, "fetch_id")

    @cached_property
    def _totals(self):
        return {_get_listing_key(row): row for row in self.law_listing_totals()}

    @cached_property
    def _provinces(self):
        return {row["region_code"] for row in self.extract_regions()}

    def directive_listing_totals(self):
        def parse_totals(page):
            return {
                "total_docs": page.directive_total(),
                "total_pages": _count_pages(page.directive_total(), 50),
            }

        return self._each("directive_list", parse_totals, ["page_no"])

    def count_local_laws(self):
        metrics = ("total_docs", "total_pages")
        rows = [
            {"region_code": code, "is_total": False}
            | {m: self._totals.get(("local", code), {}).get(m) for m in metrics}
            for code in self._provinces
        ]
        return [
            *rows,
            {"region_code": None, "is_total": True}
            | {m: sum(row[m] or 0 for row in rows) for m in metrics},
        ]

    def plan_listing_pages(self):
        totals = self._totals.values()
        return [
            select_columns(total, LISTING_KEY) | page
            for total in totals
            for page in _plan_pages(total["total_docs"], 30)
        ]

    def plan_directive_pages(self):
        counts = [
            row["total_docs"]
            for row in self.directive_listing_totals()
            if row["page_no"] == 1
        ]
        return _plan_pages(next(filter(None, reversed(counts)), 0), 50)

    def unfetched_law_tabs(self):
        tabs_by_law = {
            (fetch["scope"], fetch["doc_url"]): fetch["page"].tabs()
            for fetch in self.fetches["law_fulltext"]
        }
        return [
            {"scope": key[0], "doc_url": key[1], "page_kind": f"law_{tab}", "url": url}
            for tab in ("properties", "related")
            for key in set(tabs_by_law)
            - {
                (fetch["scope"], fetch["doc_url"])
                for fetch in self.fetches[f"law_{tab}"]
            }
            if (url := tabs_by_law[key][f"{tab}_url"])
        ]

    def listing_page_gaps(self):
        completed = defaultdict(set)
        fetched = defaultdict(set)
        for pages, rows in (
            (completed, self._law_links),
            (fetched, self.fetches["law_list"]),
        ):
            for row in rows:
                pages[_get_listing_key(row)].add(row["page_no"])
        return [
            select_columns(total, LISTING_KEY) | gap
            for listing, total in self._totals.items()
            for gap in _find_page_gaps(
                range(1, total["total_pages"] + 1), completed[listing], fetched[listing]
            )
        ]

    def directive_page_gaps(self):
        tables = (
            self.plan_directive_pages(),
            self.extract_directive_links(),
            self.fetches["directive_list"],
        )
        expected, completed, fetched = (
            {row["page_no"] for row in rows} for rows in tables
        )
        return _find_page_gaps(sorted(expected), completed, fetched)

    @cached_property
    def _kept(self):
        compacted = {
            scope: compact_laws(self._saved("law_records", scope))
            for scope in LAW_SCOPES
        }
        return compacted | {
            "directive": get_latest_by_key(self.saved["directive_records"], ["doc_id"])
        }

    @cached_property
    def _known(self):
        return {
            (scope, row["url"]) for scope, rows in self._kept.items() for row in rows
        }

    def listing_coverage(self):
        saved = {(row["scope"], row["url"]) for row in self.saved["law_records"]}
        listed = {_get_listing_key(fetch): set() for fetch in self.fetches["law_list"]}
        for link in self._law_links:
            listed[_get_listing_key(link)].add((link["scope"], link["url"]))
        return [
            dict(zip(LISTING_KEY, listing))
            | {
                "announced_docs": (
                    total_docs := self._totals.get(listing, {}).get("total_docs")
                ),
                "listed_urls": len(urls),
                "saved_urls": len(urls & saved),
                "kept_urls": len(urls & self._known),
                "coverage": len(urls & saved) / total_docs if total_docs else None,
            }
            for listing, urls in listed.items()
            if listing[1] is not None
        ]

    def respelled_urls(self):
        aliases = defaultdict(list)
        for row in sorted(self.saved["law_records"], key=lambda row: row["row_seq"]):
            if row["url"] is not None and row["region_id"] is not None:
                aliases[row["scope"], row["region_id"].lower(), row["item_id"]].append(
                    row["url"]
                )
        saved = {(row["scope"], row["url"]) for row in self.saved["law_records"]}
        return [
            {
                "scope": scope,
                "url": url,
                "region_id": extract_region(url),
                "item_id": item_id,
            }
            | {"saved_url": urls[-1], "saved_spellings": len(set(urls))}
            for scope, url in {(link["scope"], link["url"]) for link in self._law_links}
            - saved
            if (item_id := extract_query_id(url, "itemid"))
            and (urls := aliases[scope, extract_region(url).lower(), item_id])
        ]

    def delisted_laws(self):
        listed = {
            (link["scope"], extract_query_id(link["url"], "itemid"))
            for link in self._law_links
        }
        complete_listings = set(self._totals) - set(
            map(_get_listing_key, self.listing_page_gaps())
        )
        return [
            select_columns(
                law, ["scope", "item_id", "region_id", "url", "collected_at"]
            )
            | {
                "listing_complete": (law["scope"], law["region_id"])
                in complete_listings
            }
            for law in get_latest_by_key(
                self.saved["law_records"], ["scope", "item_id"]
            )
            if not is_missing(law["item_id"])
            and (law["scope"], law["item_id"]) not in listed
        ]

    def page_label_drift(self):
        page_counts = Counter()
        fetch_times = defaultdict(list)
        for fetch in self.fetches["law_properties"]:
            labels = fetch["page"].labels()
            page_counts[fetch["region_code"]] += labels is not None
            for label in labels or ():
                fetch_times[fetch["region_code"], label].append(fetch["fetched_at"])
        return [
            {
                "region_code": region,
                "label": label,
                "recognised": any(phrase in label for phrase, _ in LAW_LABELS),
            }
            | {
                "pages": len(times),
                "share": len(times) / page_counts[region],
                "first_seen": min(times),
            }
            for (region, label), times in fetch_times.items()
        ]

    @cached_property
    def _laws(self):
        fulltext, properties, related = (
            {(fetch["scope"], fetch["doc_url"]): fetch for fetch in self.fetches[kind]}
            for kind in ("law_fulltext", "law_properties", "law_related")
        )
        laws = {}
        for key, fetch in fulltext.items():
            if not fetch["page"].tabs()["has_properties"]:
                continue
            details = key in properties and properties[key]["page"].properties()
            page = properties[key]["page"] if details else fetch["page"]
            laws[key] = (
                details or dict.fromkeys(DETAIL_FIELDS, "-") | page.fallback()
            ) | {
                "scope": key[0],
                "url": key[1],
                "fetch_id": fetch["fetch_id"],
                "source": "properties" if details else "fulltext",
                "region_id": extract_region(key[1]),
                "item_id": extract_query_id(key[1], "itemid"),
                "files": page.attachments(),
                "relations": (
                    related[key]["page"].relations()
                    if key in related and page.tabs()["has_related"]
                    else []
                ),
            }
        return laws

    def assemble_law_records(self):
        return [
            select_columns(law, ["scope", "fetch_id", "source", *LAW_FIELDS])
            for law in self._laws.values()
        ]

    def assemble_law_relations(self):
        return [
            select_columns(law, ["scope", "region_id", "item_id"])
            | {
                "doc_url": law["url"],
                "pos": pos,
                "new_doc_code": "_".join(law["doc_code"].split(" ")) or "-",
                **relation,
            }
            for law in self._laws.values()
            for pos, relation in enumerate(law["relations"], start=1)
        ]

    def assemble_law_files(self):
        return [
            select_columns(law, ["scope", "region_id", "item_id", "doc_code"])
            | {"doc_url": law["url"], "pos": pos, "download_url": file["download_url"]}
            for law in self._laws.values()
            for pos, file in enumerate(law["files"], start=1)
            if file["is_best"]
        ]

    def stream_assemble_laws(self):
        return [
            select_columns(law, ["scope", "source", *LAW_FIELDS])
            | {
                "relation_rows": len(law["relations"]),
                "file_rows": sum(file["is_best"] for file in law["files"]),
            }
            for law in self._laws.values()
        ]

    def stream_directive_catalogue(self):
        saved = [
            row | {"fetch_id": None}
            for row in get_latest_by_key(self.saved["directive_records"], ["doc_id"])
        ]
        fetched = [row for row in self.extract_directive_info() if row["doc_id"] != "-"]
        return list(
            {
                row["doc_id"]: select_columns(row, [*DIRECTIVE_FIELDS, "fetch_id"])
                for row in saved + fetched
            }.values()
        )

    @cached_property
    def _recent(self):
        return [
            (*_get_listing_key(fetch), parse(fetch["page"]))
            for kind, parse in (
                ("law_list", Page.law_links),
                ("directive_list", Page.directive_links),
            )
            for fetch in self.fetches[kind]
            if fetch["page_no"] in range(1, 21)
        ]

    def stream_new_urls(self):
        listed = {(scope, url) for scope, _, urls in self._recent for url in urls}
        return [{"scope": scope, "url": url} for scope, url in listed - self._known]

    def new_url_counts(self):
        is_new_flags = defaultdict(list)
        for scope, region, urls in self._recent:
            for key in ((scope, region, False), (scope, None, True)):
                is_new_flags[key] += [(scope, url) not in self._known for url in urls]
        return [
            dict(zip([*LISTING_KEY, "is_total"], key))
            | {"listed_links": len(flags), "new_links": sum(flags)}
            for key, flags in is_new_flags.items()
        ]

    def build_update_frontier(self):
        return self._frontier(self._known)

    def _frontier(self, known_urls):
        crawled = [
            (scope, urls)
            for scope, code, urls in self._recent
            if scope != "local" or code in self._provinces
        ]
        new = {(scope, url) for scope, urls in crawled for url in urls} - known_urls
        failed = {
            (row["scope"], row["url"])
            for row in self.saved["failed_urls"]
            if row["url"]
        }
        return [
            {"scope": k[0], "url": k[1], "is_new": k in new, "was_failed": k in failed}
            for k in new | failed
        ]

    def _due_links(self, scope):
        if scope == "directive":
            planned_pages = {page["page_no"] for page in self.plan_directive_pages()}
            return [
                link
                for link in self.extract_directive_links()
                if link["page_no"] in planned_pages
            ]
        return [
            link
            for link in self._law_links
            if link["scope"] == scope
            and (scope == "central" or link["region_code"] in self._provinces)
            if 1
            <= (link["page_no"] or 0)
            <= self._totals.get(_get_listing_key(link), {}).get("total_pages", 0)
        ]

    def _listed(self, scope):
        return {link["url"] for link in self._due_links(scope)}

    def _collected(self, scope, urls):
        if scope != "directive":
            return [
                law
                for url in urls
                if (law := self._laws.get((scope, url))) and law["item_id"]
            ]
        latest_ids = {
            fetch["url"]: fetch["fetch_id"] for fetch in self.fetches["directive"]
        }
        records = [
            row
            for row in self.extract_directive_info()
            if latest_ids[row["url"]] == row["fetch_id"]
        ]
        return [row for row in records if row["url"] in urls and row["doc_id"] != "-"]

    def checkpoint_crawl_extraction(self):
        chunks = defaultdict(list)
        for scope in SCOPES:
            docs_by_url = {
                row["url"]: row for row in self._collected(scope, self._listed(scope))
            }
            links = sorted(
                self._due_links(scope),
                key=lambda link: (link.get("region_code"), link["page_no"]),
            )
            for url, link in {link["url"]: link for link in reversed(links)}.items():
                chunks[
                    scope, link.get("region_code"), _count_pages(link["page_no"], 10)
                ].append(docs_by_url.get(url, {}))
        return [
            dict(zip([*LISTING_KEY, "chunk_no"], chunk_key))
            | {
                "url_count": len(docs),
                "record_rows": len(docs) - docs.count({}),
                "failed_count": docs.count({}),
            }
            | {"relation_rows": sum(len(doc.get("relations", [])) for doc in docs)}
            | {
                "file_rows": sum(
                    file["is_best"] for doc in docs for file in doc.get("files", [])
                )
            }
            for chunk_key, docs in chunks.items()
        ]

    def collection_failures(self):
        latest_fetches = {
            (fetch["scope"], fetch["doc_url"]): fetch
            for fetch in self.fetches["law_fulltext"]
        }
        latest_fetches |= {
            ("directive", fetch["url"]): fetch for fetch in self.fetches["directive"]
        }

        def classify_failure(scope, fetch):
            if fetch is None:
                return {"reason": "never_fetched", "fetch_id": None}
            if not (
                fetch["page"].directive()
                if scope == "directive"
                else fetch["page"].tab_anchors()
            ):
                return {"reason": "error_page", "fetch_id": fetch["fetch_id"]}
            is_complete = scope == "directive" or fetch["page"].tabs()["has_properties"]
            return {
                "reason": "no_id" if is_complete else "no_properties_tab",
                "fetch_id": fetch["fetch_id"],
            }

        return [
            {"scope": scope, "url": url}
            | classify_failure(scope, latest_fetches.get((scope, url)))
            for scope in SCOPES
            for url in self._listed(scope)
            - {row["url"] for row in self._collected(scope, self._listed(scope))}
        ]

    def stale_catalogue_fields(self):
        latest_ids = {
            fetch["url"]: fetch["fetch_id"] for fetch in self.fetches["directive"]
        }
        directives = (
            row
            for row in self.extract_directive_info()
            if latest_ids[row["url"]] == row["fetch_id"]
        )
        fresh = self._laws | {("directive", row["url"]): row for row in directives}
        stale = []
        for scope, rows in self._kept.items():
            for old in (
                row
                for row in get_latest_by_key(rows, ["url"])
                if (scope, row["url"]) in fresh
            ):
                new = fresh[scope, old["url"]]
                keys = {
                    "scope": scope,
                    "url": old["url"],
                    "row_seq": old["row_seq"],
                    "fetch_id": new["fetch_id"],
                }
                for field in (
                    DIRECTIVE_FIELDS[1:-1] if scope == "directive" else DETAIL_FIELDS
                ):
                    normalize = str if field == "download_url" else fold
                    if not is_missing(new[field]) and (
                        is_missing(old[field])
                        or normalize(old[field]) != normalize(new[field])
                    ):
                        stale.append(
                            keys
                            | {
                                "field": field,
                                "saved_value": old[field],
                                "fresh_value": new[field],
                            }
                        )
        return stale

    def _snapshots(self, scope, updating, frontier=None):
        """Return the scope's compacted tables by name. The first element of a row's `order` is True for new rows."""
        frontier = self.build_update_frontier() if frontier is None else frontier
        frontier_urls = {row["url"] for row in frontier if row["scope"] == scope}
        documents = self._collected(
            scope, frontier_urls if updating else self._listed(scope)
        )
        fetch_ids = {row["url"]: row["fetch_id"] for row in documents}

        def build_history(table_name, new_rows):
            saved_rows = [
                row | {"order": (False, row["row_seq"])}
                for row in self._saved(table_name, scope)
                if updating
            ]
            return saved_rows + [
                row | {"order": (True, fetch_ids[url], row.get("pos", 0))}
                for row in new_rows
                if row.get("scope", scope) == scope
                and (url := row.get("doc_url") or row["url"]) in fetch_ids
            ]

        if scope == "directive":
            return {
                "directive_info": get_latest_by_key(
                    build_history("directive_records", documents), ["doc_id"], "order"
                )
            }
        return {
            "law_info": compact_laws(build_history("law_records", documents), "order"),
            "law_relation": get_latest_by_key(
                build_history("law_relations", self.assemble_law_relations()),
                RELATION_KEY,
                "order",
            ),
            "law_file": get_latest_by_key(
                build_history("law_files", self.assemble_law_files()), FILE_KEY, "order"
            ),
        }

    def _records(self, scope, updating):
        name, fields = (
            ("directive_info", DIRECTIVE_FIELDS)
            if scope == "directive"
            else ("law_info", LAW_FIELDS)
        )
        rows = self._snapshots(scope, updating)[name]
        return [
            select_columns(row, fields)
            | ({"is_new": row["order"][0]} if updating else {})
            for row in rows
        ]

    def published(self, updating, frontier=None):
        central, local = (
            self._snapshots(scope, updating, frontier) for scope in LAW_SCOPES
        )
        combined = {name: central[name] + local[name] for name in central}
        for name, key in (
            ("law_info", ["region_id", "item_id"]),
            ("law_file", ["region_id", *FILE_KEY]),
        ):
            combined[name] = get_latest_by_key(
                [row | {"place": i} for i, row in enumerate(combined[name])],
                key,
                "place",
            )
        return combined | self._snapshots("directive", updating, frontier)

    def snapshots_after(self, frontier):
        return [
            _to_union_row(name, row_number, row)
            | {"scope": scope, "is_new": row["order"][0]}
            for scope in SCOPES
            for name, rows in self._snapshots(scope, True, frontier).items()
            for row_number, row in enumerate(
                sorted(rows, key=lambda row: row["order"]), start=1
            )
        ]

    def snapshots_after_forgetting(self, *scopes):
        return self.snapshots_after(
            self._frontier({key for key in self._known if key[0] not in scopes})
        )

    def refresh_stale_records(self):
        return self.snapshots_after(self.stale_catalogue_fields())

    def maintain_shared_catalogue(self):
        full_run_ids = {
            run["run_id"]
            for run in self.saved["crawl_runs"]
            if run["run_kind"] == "full"
        }

        def get_full_run_rows(table_name, scope):
            return [
                row
                for row in self._saved(table_name, scope)
                if row["run_id"] in full_run_ids
            ]

        compacted = {
            scope: compact_laws(get_full_run_rows("law_records", scope))
            for scope in LAW_SCOPES
        }
        compacted["directive"] = get_latest_by_key(
            get_full_run_rows("directive_records", "directive"), ["doc_id"]
        )
        frontier = self._frontier(
            {(scope, row["url"]) for scope, rows in compacted.items() for row in rows}
        )
        return [
            {
                column: value or None
                for column, value in _to_union_row(name, row_number, row).items()
            }
            for name, rows in self.published(True, frontier).items()
            for row_number, row in enumerate(
                sorted(rows, key=lambda row: (row.get("scope", ""), row["order"])),
                start=1,
            )
        ]

    def collect_central_laws(self):
        return self._records("central", updating=False)

    def collect_local_laws(self):
        return self._records("local", updating=False)

    def collect_directives(self):
        return self._records("directive", updating=False)

    def update_central_laws(self):
        return self._records("central", updating=True)

    def update_local_laws(self):
        return self._records("local", updating=True)

    def update_directives(self):
        return self._records("directive", updating=True)

    def build_catalogue(self):
        row_counts = {
            name: len(rows) for name, rows in self.published(updating=False).items()
        }
        listed = {scope: self._listed(scope) for scope in SCOPES}
        row_counts["failure_ledger"] = sum(
            len(urls) - len(self._collected(scope, urls))
            for scope, urls in listed.items()
        )
        return [
            {"table_name": name, "row_count": count, "produced": count > 0}
            for name, count in row_counts.items()
        ]

    def update_catalogue(self):
        return [
            {"table_name": name, "row_count": len(rows), "produced": bool(rows)}
            | {"new_rows": sum(row["order"][0] for row in rows)}
            for name, rows in self.published(updating=True).items()
        ]
