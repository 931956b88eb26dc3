"""Data quality reports for saved laws: validity, completeness and data loss from compaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexloom.analytics.corpus import get_latest_laws
from lexloom.extraction.laws import ID_PARAMETER, LABEL_TO_FIELDS
from lexloom.functions.dates import day_first_date, iso_date
from lexloom.functions.text import (
    all_populated,
    fold,
    normalize_or_null,
    is_populated,
    is_missing,
    trim,
)
from lexloom.functions.urls import query_id, url_region
from lexloom.model import LAW_DETAIL_FIELDS, LAW_FILE, LAW_INFO, LAW_RELATION, LOCAL
from lexloom.operators.compaction import deduplicate_rows
from lexloom.operators.joins import skew_join, union_all
from lexloom.session import checkpoint


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array of the validation rules each law row violates (empty for a valid row)."""
    issue_date = iso_date("issue_date")
    effective_date = iso_date("effective_date")
    rules = {
        "no_id": is_missing("item_id"),
        "no_url": is_missing("url"),
        "id_mismatch": all_populated("item_id", "url")
        & (F.col("item_id") != query_id("url", ID_PARAMETER)),
        "region_mismatch": is_populated("url")
        & ~F.equal_null("region_id", url_region("url")),
        "empty_record": F.forall(F.array(*LAW_DETAIL_FIELDS), is_missing),
        "bad_issue_date": is_populated("issue_date") & F.isnull(issue_date),
        "bad_effective_date": is_populated("effective_date") & F.isnull(effective_date),
        "effective_before_issue": effective_date < issue_date,
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return records.withColumn("broken_rules", F.array_compact(violations))


def parse_law_dates(records: DataFrame) -> DataFrame:
    """Return each law's parsed issue and effective dates, their source formats, and the lag in days."""

    def parse_date_field(field: str, date_alias: str, state_alias: str) -> list[Column]:
        iso = iso_date(trim(field))
        day_first = day_first_date(trim(field))
        parse_state = F.when(is_missing(field), "missing").when(F.isnotnull(iso), "iso")
        parse_state = parse_state.when(F.isnotnull(day_first), "day_first").otherwise(
            "unreadable"
        )
        return [
            F.coalesce(iso, day_first).alias(date_alias),
            parse_state.alias(state_alias),
        ]

    dates = records.select(
        "row_seq",
        *parse_date_field("issue_date", "issued_on", "issue_state"),
        *parse_date_field("effective_date", "effective_on", "effective_state"),
    )
    return dates.withColumn("lag_days", F.datediff("effective_on", "issued_on"))


def compute_fill_rates(laws: DataFrame) -> DataFrame:
    """Compute the fill rate and distinct value count per scope, region and detail field."""
    unpivoted = laws.unpivot(
        ["scope", "region_id"], LAW_DETAIL_FIELDS, "field", "value"
    )
    # Most fields have low cardinality, so pre-aggregating leaves far fewer values to normalize.
    value_counts = (
        unpivoted.groupBy("scope", "region_id", "field", "value")
        .count()
        .withColumn("value", normalize_or_null("value"))
    )
    return value_counts.groupBy("scope", "region_id", "field").agg(
        F.expr("sum(count) AS laws"),
        F.expr("sum(nvl2(value, count, 0)) AS filled"),
        F.expr("sum(nvl2(value, count, 0)) / sum(count) AS fill_rate"),
        F.expr("count(DISTINCT value) AS distinct_values"),
    )


def find_region_collisions(records: DataFrame) -> DataFrame:
    """Find ids and (code, title) pairs shared by multiple provinces. Compaction keeps only one law per key."""
    local_laws = records.where(
        (F.col("scope") == LOCAL) & all_populated("region_id", "item_id")
    )
    local_laws = local_laws.withColumn("region", fold("region_id"))
    id_keys = local_laws.selectExpr(
        "'item_id' AS kind", "item_id AS key_1", "'' AS key_2", "region"
    )
    code_title_keys = get_latest_laws(local_laws).select(
        F.lit("code_title").alias("kind"),
        normalize_or_null("doc_code").alias("key_1"),
        normalize_or_null("title").alias("key_2"),
        "region",
    )
    all_keys = id_keys.unionByName(code_title_keys.dropna())
    regions_by_key = all_keys.groupBy("kind", "key_1", "key_2").agg(
        F.sort_array(F.collect_set("region")).alias("regions")
    )
    return regions_by_key.selectExpr(
        "kind", "key_1", "key_2", "size(regions) AS region_count", "regions"
    ).where("region_count > 1")


def find_orphaned_ids(
    records: DataFrame, relations: DataFrame, files: DataFrame
) -> DataFrame:
    """Find ids that have relations or files but no parent record after compaction, along with the reason."""
    dfs_by_kind = {
        "saved": records,
        "kept": deduplicate_rows(records, LAW_INFO, within=["scope"]),
        # Compaction keeps one child row per key, so counting distinct keys gives the same result.
        "relation": relations.select("scope", *LAW_RELATION.key).distinct(),
        "file": files.select("scope", *LAW_FILE.key).distinct(),
    }
    tagged_ids = union_all(
        df.selectExpr("scope", "item_id", f"'{kind}' AS kind")
        for kind, df in dfs_by_kind.items()
    )
    counts = tagged_ids.groupBy("scope", "item_id").agg(
        *(F.expr(f"count_if(kind = '{k}') AS {k}_rows") for k in dfs_by_kind)
    )
    return counts.where(
        "item_id IS NOT NULL AND kept_rows = 0 AND relation_rows + file_rows > 0"
    ).selectExpr(
        "scope",
        "item_id",
        "IF(saved_rows > 0, 'lost_to_duplicate', 'never_saved') AS reason",
        "relation_rows",
        "file_rows",
    )


def summarize_label_usage(page_labels: DataFrame) -> DataFrame:
    """Report properties page counts and first-seen time per region and label, and whether extraction maps the label."""
    # Append a null label per page to get page totals in the same aggregation, so the HTML is parsed only once.
    exploded = page_labels.selectExpr(
        "region_code", "fetched_at", "explode(array_append(labels, NULL)) AS label"
    )
    counts = checkpoint(
        exploded.groupBy("region_code", "label").agg(
            F.count("*").alias("pages"), F.min("fetched_at").alias("first_seen")
        )
    )
    region_totals = counts.where("label IS NULL").selectExpr(
        "region_code", "pages AS region_pages"
    )
    is_recognised = F.exists(
        F.lit(list(LABEL_TO_FIELDS)),
        lambda known_label: F.contains("label", known_label),
    )
    return skew_join(
        counts.where("label IS NOT NULL"), region_totals, ["region_code"]
    ).select(
        "region_code",
        "label",
        is_recognised.alias("recognised"),
        "pages",
        F.expr("pages / region_pages AS share"),
        "first_seen",
    )
