"""Reference helpers for text normalization, date and URL parsing, and compaction."""

import re
from datetime import date
from urllib.parse import parse_qs, urlsplit

DETAIL_FIELDS = (
    "doc_code title doc_type issuer validity_status issue_date effective_date signer_title signer coverage"
).split()
LAW_FIELDS = ["region_id", "item_id", *DETAIL_FIELDS, "url"]
DIRECTIVE_FIELDS = "doc_id doc_code issue_date effective_date doc_type issuer signer subject download_url url".split()
RELATION_KEY = ["region_id", "item_id", "relation_item_id", "relation_type"]
FILE_KEY = ["item_id", "download_url"]


def select_columns(row, columns):
    return {column: row[column] for column in columns}


def fold(value):
    return None if value is None else " ".join(value.split()).lower()


def is_missing(value):
    return fold(value) in (None, "", "-", "none")


def parse_day_first_date(text, separator):
    if parts := re.fullmatch(
        separator.join(["([0-9]{1,2})", "([0-9]{1,2})", "([1-9][0-9]{3})"]), text
    ):
        return parse_iso_date(f"{parts[3]}-{parts[2]:0>2}-{parts[1]:0>2}")
    return None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def extract_query_id(url, param_name):
    params = {
        key.lower(): values
        for key, values in parse_qs(url.split("#")[0].partition("?")[2]).items()
    }
    return params.get(param_name, [""])[0].strip()


def extract_link_id(url, param_name):
    id_match = re.search(f"[?&]{param_name}=([0-9]+)", url, re.IGNORECASE)
    return extract_query_id(url, param_name) or (id_match[1] if id_match else "-")


def extract_region(url):
    return urlsplit(url).path.strip("/").split("/")[0]


def get_latest_by_key(rows, key_columns, order_by="row_seq"):
    latest = {
        tuple(row[column] for column in key_columns): row
        for row in sorted(rows, key=lambda row: row[order_by])
    }
    return sorted(latest.values(), key=lambda row: row[order_by])


def compact_laws(rows, order_by="row_seq"):
    def completeness_key(row):
        scored_fields = [
            *LAW_FIELDS,
            "issue_date",
            "effective_date",
            "validity_status",
            "issuer",
        ]
        score = sum(not is_missing(row[field]) for field in scored_fields)
        return score, len(row["title"] or "") + len(row["issuer"] or ""), row[order_by]

    best_by_key, unkeyed_rows = {}, []
    for row in sorted(
        get_latest_by_key(rows, ["item_id"], order_by), key=completeness_key
    ):
        if is_missing(row["doc_code"]) or is_missing(row["title"]):
            unkeyed_rows.append(row)
        else:
            best_by_key[fold(row["doc_code"]), fold(row["title"])] = row
    return [*best_by_key.values(), *unkeyed_rows]
