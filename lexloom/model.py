"""Catalogue table definitions: columns, keys, deduplication rules and export names."""

from collections.abc import Mapping
from dataclasses import dataclass

CENTRAL = "central"
LOCAL = "local"
DIRECTIVE = "directive"
# In publication order: if two scopes contain the same key, the later scope takes precedence.
LAW_SCOPES = (CENTRAL, LOCAL)
SCOPES = (*LAW_SCOPES, DIRECTIVE)

# Arrival order of saved rows: by run, then document within the run, then position on the document's page.
ARRIVAL_COLUMNS = ("run_no", "row_seq", "pos")
ARRIVAL_SCHEMA = "run_no int, row_seq bigint, pos int"

# Placeholder that extraction writes for a field missing from the page.
MISSING_VALUE = "-"

# The portal's validity status and relation type labels, normalised with `fold`.
IN_FORCE = "còn hiệu lực"
EXPIRED = "hết hiệu lực"
BASED_ON = "căn cứ"
CITES = "dẫn chiếu"
GUIDES = "hướng dẫn"
AMENDS = "sửa đổi"
AMENDED_BY = "bị sửa đổi"
REPLACES = "thay thế"
REPLACED_BY = "bị thay thế"


@dataclass(frozen=True, eq=False)
class DuplicateRule:
    """Rule for matching duplicate records that have different keys and ranking them by completeness.

    Attributes:
        match_on: fields that must all be populated and equal after normalisation.
        weights: the amount each populated field adds to a record's completeness score.
        length_of: fields whose combined length breaks ties between equal scores.
    """

    match_on: tuple[str, ...]
    weights: Mapping[str, int]
    length_of: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a catalogue table. All fields are strings.

    Attributes:
        name: the table name, used in reports and as the publication folder.
        folder: the table's folder within a scope.
        scopes: the scopes that contain the table, in publication order.
        headers: the CSV header of each field, in column order.
        key: deduplication key within a scope; the latest row per key is kept.
        duplicates: rule for a second deduplication pass over rows with different keys.
        publication_key: deduplication key across scopes; the last row per key is kept. Must include `key`.
        numbered: whether snapshots and exports start with an `id` from 1 to N. Incompatible with `duplicates`.
        file_name: the file name for single-file exports.
    """

    name: str
    folder: str
    scopes: tuple[str, ...]
    headers: Mapping[str, str]
    key: tuple[str, ...]
    duplicates: DuplicateRule | None = None
    publication_key: tuple[str, ...] = ()
    numbered: bool = False
    file_name: str = "table.csv"

    def __post_init__(self) -> None:
        if self.numbered and self.duplicates:
            raise ValueError(
                f"{self.name} can be numbered or have a duplicate rule, but not both"
            )

    @property
    def fields(self) -> list[str]:
        return list(self.headers)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field} string" for field in self.headers)

    @property
    def saved_schema(self) -> str:
        return f"{self.schema}, {ARRIVAL_SCHEMA}"

    @property
    def number_column(self) -> str | None:
        """Name of the snapshot's row number column (1 to N in sort order), if it has one."""
        return "id" if self.numbered else "position" if self.duplicates else None

    @property
    def export_headers(self) -> dict[str, str]:
        return {"id": "id", **self.headers} if self.numbered else dict(self.headers)


# Downstream consumers of the CSV exports expect the Korean headers and file names below.
_LAW_HEADERS = {
    "region_id": "regionID",
    "item_id": "itemID",
    "doc_code": "문서코드",
    "title": "법령명",
    "doc_type": "문서유형",
    "issuer": "발급기관",
    "validity_status": "유효상태",
    "issue_date": "발행일",
    "effective_date": "발효일",
    "signer_title": "서명자 직위",
    "signer": "서명자",
    "coverage": "유효범위",
    "url": "url",
}
_DOUBLE_WEIGHT_FIELDS = ("issuer", "validity_status", "issue_date", "effective_date")

LAW_INFO = Table(
    name="law_info",
    folder="info",
    scopes=LAW_SCOPES,
    headers=_LAW_HEADERS,
    key=("item_id",),
    duplicates=DuplicateRule(
        match_on=("doc_code", "title"),
        weights={
            field: 2 if field in _DOUBLE_WEIGHT_FIELDS else 1 for field in _LAW_HEADERS
        },
        length_of=("title", "issuer"),
    ),
    publication_key=("item_id", "region_id"),
    file_name="베트남_법령_기본정보.csv",
)

LAW_RELATION = Table(
    name="law_relation",
    folder="relation",
    scopes=LAW_SCOPES,
    headers={
        "region_id": "regionID",
        "item_id": "itemID",
        "new_doc_code": "신규문서코드",
        "relation_item_id": "relation_itemID",
        "relation_type": "관계유형",
    },
    key=("item_id", "relation_item_id", "relation_type", "region_id"),
    numbered=True,
    file_name="베트남_법령_관계정보.csv",
)

LAW_FILE = Table(
    name="law_file",
    folder="download_link",
    scopes=LAW_SCOPES,
    headers={
        "region_id": "regionID",
        "item_id": "itemID",
        "doc_code": "문서코드",
        "download_url": "다운로드 링크",
    },
    key=("item_id", "download_url"),
    publication_key=("item_id", "download_url", "region_id"),
    numbered=True,
    file_name="베트남_법령_파일링크.csv",
)

DIRECTIVE_INFO = Table(
    name="directive_info",
    folder="info",
    scopes=(DIRECTIVE,),
    headers={
        "doc_id": "docid",
        "doc_code": "문서코드",
        "issue_date": "발행일",
        "effective_date": "발효일",
        "doc_type": "문서유형",
        "issuer": "발급기관",
        "signer": "서명자",
        "subject": "문서명",
        "download_url": "다운로드링크",
        "url": "url",
    },
    key=("doc_id",),
    file_name="베트남_중앙정부_행정_지시_문서_기본정보.csv",
)

LAW_TABLES = (LAW_INFO, LAW_RELATION, LAW_FILE)
TABLES = (*LAW_TABLES, DIRECTIVE_INFO)

# The ten descriptive fields of a law, excluding those derived from its URL.
LAW_DETAIL_FIELDS = [
    field for field in LAW_INFO.fields if field not in ("region_id", "item_id", "url")
]
