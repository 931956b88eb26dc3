"""Reference implementations of the CSV archive jobs, using the standard library's CSV reader."""

import csv
import io
from collections import defaultdict

from lexloom.model import TABLES
from lexloom.sources.csv_archive import FOLDER_TABLES
from tests.brute_force.values import (
    FILE_KEY,
    RELATION_KEY,
    compact_laws,
    get_latest_by_key,
    select_columns,
)
from tests.support import read_rows


def parse_csv(content):
    """Parse CSV content and return its status, header and rows."""
    # Append a sentinel line to detect an unclosed quote, which would absorb it into the quoted field.
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}") + "\nthe end"
    *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
    if last_record != ["the end"] or any(
        len(record) > len(records[0]) for record in records
    ):
        return "unreadable", [], []
    return ("ok", records[0], records[1:]) if records else ("empty", [], [])


class Archive:
    def __init__(self, folder):
        self.files = sorted(
            read_rows(folder, "chunk_files"), key=lambda file: file["file_id"]
        )
        for file in self.files:
            file["status"], file["header"], file["rows"] = parse_csv(file["content"])
            file["place"] = file["scope"], file["folder"]
        self.chunks = [
            f
            for f in self.files
            if f["file_name"] not in ("merged_result.csv", "updated_result.csv")
        ]

    @staticmethod
    def records(file):
        headers = FOLDER_TABLES[file["place"]].headers
        return [
            select_columns(file, ["file_id", "scope"])
            | {"row_no": row_no}
            | {
                field: dict(zip(file["header"], row)).get(header) or None
                for field, header in headers.items()
            }
            for row_no, row in enumerate(file["rows"], start=1)
        ]

    def compacted(self, folder_key, files):
        rows = [
            row | {"row_seq": (file["file_id"], row["row_no"])}
            for file in files
            for row in self.records(file)
        ]
        if folder_key[0] == "directive":
            return get_latest_by_key(rows, ["doc_id"])
        if folder_key[1] == "info":
            return compact_laws(rows)
        return get_latest_by_key(
            rows, RELATION_KEY if folder_key[1] == "relation" else FILE_KEY
        )

    def audit_chunk_files(self):
        audits = []
        for file in self.files:
            expected_headers = list(FOLDER_TABLES[file["place"]].headers.values())
            findings = {
                "row_count": len(file["rows"]),
                "short_rows": sum(
                    len(row) < len(file["header"]) for row in file["rows"]
                ),
                "absent_columns": [
                    name for name in expected_headers if name not in file["header"]
                ],
                "unknown_columns": [
                    name
                    for name in file["header"]
                    if name not in [*expected_headers, "id"]
                ],
            }
            audits.append(
                select_columns(file, ["file_id", "status"])
                | (findings if file["header"] else dict.fromkeys(findings))
            )
        return audits

    def import_law_chunks(self):
        law_chunks = [
            file
            for file in self.chunks
            if file["folder"] == "info" and file["scope"] != "directive"
        ]
        return [record for file in law_chunks for record in self.records(file)]

    def merge_chunk_folders(self):
        merge_stats = []
        for folder_key in {file["place"] for file in self.files}:
            files = [file for file in self.chunks if file["place"] == folder_key]
            files_read = sum(file["status"] == "ok" for file in files)
            merge_stats.append(
                {
                    "scope": folder_key[0],
                    "folder": folder_key[1],
                    "files_read": files_read,
                    "files_skipped": len(files) - files_read,
                }
                | {
                    "rows_read": sum(len(f["rows"]) for f in files),
                    "rows_written": len(self.compacted(folder_key, files)),
                }
            )
        return merge_stats

    def migrate_chunk_archive(self):
        files = [
            file for file in self.files if file["file_name"] != "merged_result.csv"
        ]
        dedup_keys = {
            "law_info": ["region_id", "item_id"],
            "law_file": ["region_id", *FILE_KEY],
        }
        keys_by_table = defaultdict(set)
        for folder_key, table in FOLDER_TABLES.items():
            rows = self.compacted(
                folder_key, [file for file in files if file["place"] == folder_key]
            )
            key_columns = dedup_keys.get(table.name, ["row_seq"])
            keys_by_table[table.name] |= {
                tuple(select_columns(row, key_columns).values()) for row in rows
            }
        return [
            {"table_name": name, "row_count": len(keys), "produced": bool(keys)}
            for name, keys in keys_by_table.items()
        ]

    def read_saved_snapshots(self):
        snapshots = {
            file["place"]: file
            for file in self.files
            if file["file_name"] == "merged_result.csv"
        }
        summaries = []
        for folder_key in FOLDER_TABLES:
            file = snapshots.get(folder_key, {"status": "absent", "rows": []})
            urls = {
                dict(zip(file["header"], row)).get("url") for row in file["rows"]
            } - {None, ""}
            counts = {"row_count": len(file["rows"]), "known_urls": len(urls)}
            summaries.append(
                {
                    "scope": folder_key[0],
                    "folder": folder_key[1],
                    "status": file["status"],
                }
                | counts
            )
        return summaries

    def publish_from_csv_snapshots(self):
        snapshots = {
            file["place"]: file
            for file in self.files
            if file["file_name"] == "merged_result.csv"
        }
        dedup_keys = {
            "law_info": ["region_id", "item_id"],
            "law_file": ["region_id", *FILE_KEY],
        }
        null_row = {field: None for table in TABLES for field in table.export_headers}
        published = []
        for table in TABLES:
            files = [
                file
                for scope in table.scopes
                if (file := snapshots.get((scope, table.folder))) and file["rows"]
            ]
            rows = [
                row | {"row_seq": n}
                for n, row in enumerate(
                    row for file in files for row in self.records(file)
                )
            ]
            if any(
                table.headers[field] in file["header"]
                for field in dedup_keys.get(table.name, [])
                for file in files
            ):
                rows = sorted(
                    get_latest_by_key(rows, dedup_keys[table.name]),
                    key=lambda row: row["row_seq"],
                )
            numbered_rows = (
                select_columns(row | {"id": n}, table.export_headers)
                for n, row in enumerate(rows, start=1)
            )
            published += [
                null_row | row | {"table_name": table.name} for row in numbered_rows
            ]
        return published
