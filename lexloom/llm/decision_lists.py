"""Learn ordered threshold rules by sequential covering, using only DataFrame aggregations.

Based on Cohen, "Fast effective rule induction" (1995). Each rule is grown on two thirds of the examples, one condition
at a time by information gain, and pruned on the held-out third. The examples it covers are then removed, and the next
rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """A comparison of a numeric column with a threshold. `str()` renders it as Spark SQL."""

    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching rows. `str()` renders it as Spark SQL."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions)) or "true"

    def covers(self) -> Column:
        """Return whether all conditions hold. A condition on a null value counts as false."""
        return F.expr(str(self)).eqNullSafe(True)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a single CASE expression that returns the SQL text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(), str(rule))
    return case_expr


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    initial_rules: Sequence[Rule] = (),
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Return `initial_rules` followed by learned rules that reject the bad examples they miss.

    `examples` has the numeric `features` and two boolean columns: `good`, and `held_back`, which marks the holdout set
    used for pruning. It is scanned several times per rule. Learning stops at the first rule that covers fewer than
    `min_support` bad examples, has a precision below `min_precision`, or is mostly wrong on the holdout set. There is
    no other limit on the number or length of rules. Ties between conditions are broken by the widest relative gap
    between feature values, then by feature name.
    """
    rules = list(initial_rules)
    while True:
        uncovered = examples.where(first_matching_rule(rules).isNull())
        if not (conditions := _grow_rule(uncovered.where("NOT held_back"), features)):
            break
        prefixes = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        prefix_stats = uncovered.agg(*map(_coverage_stats, prefixes)).first()
        # On ties, `max` returns the first prefix, which is the shortest.
        rule, stats = max(
            zip(prefixes, prefix_stats), key=lambda pair: pair[1].held_back_precision
        )
        if (
            stats.bad < max(min_support, min_precision * stats.rows)
            or stats.held_back_precision < 0.5
        ):
            break
        rules.append(rule)
    return rules


def _coverage_stats(rule: Rule) -> Column:
    """Aggregate a rule's coverage. Precision is Laplace-smoothed, so a rule that covers no holdout rows scores 0.5."""
    is_covered = rule.covers()
    is_bad = ~F.col("good")
    is_holdout = F.col("held_back")
    precision = (F.count_if(is_covered & is_holdout & is_bad) + 1) / (
        F.count_if(is_covered & is_holdout) + 2
    )
    return F.struct(
        F.count_if(is_covered).alias("rows"),
        F.count_if(is_covered & is_bad).alias("bad"),
        precision.alias("held_back_precision"),
    )


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> tuple[Condition, ...]:
    """Greedily add conditions until no good example is covered or no split has positive gain.

    Each condition excludes some examples, so the loop terminates.
    """
    conditions = ()
    while best := _rank_splits(
        examples.where(Rule(conditions).covers()), features
    ).first():
        conditions += (
            Condition(
                best.feature,
                best.operator,
                _choose_round_threshold(best.value, best.next_value),
            ),
        )
        if best.bad == best.rows:
            break
    return conditions


def _rank_splits(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank both sides of every split between consecutive feature values by FOIL gain, then by relative gap width."""
    values = examples.select("good", *(F.col(name).cast("double") for name in features))
    counts = (
        values.unpivot("good", list(features), "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .agg(F.count_if(~F.col("good")).alias("bad"), F.count("*").alias("rows"))
    )
    feature_window = Window.partitionBy("feature")
    running_window = feature_window.orderBy("value")
    gaps = counts.select(
        "feature",
        "value",
        F.lead("value").over(running_window).alias("next_value"),
        *(
            F.sum(name).over(running_window).alias(f"low_{name}")
            for name in ("bad", "rows")
        ),
        *(
            F.sum(name).over(feature_window).alias(f"all_{name}")
            for name in ("bad", "rows")
        ),
    )
    splits = gaps.dropna().selectExpr(
        "*",
        "stack(2, '<=', low_bad, low_rows, '>', all_bad - low_bad, all_rows - low_rows) AS (operator, bad, rows)",
    )
    gain = F.expr("bad * (log2(bad / rows) - log2(all_bad / all_rows))")
    gap_width = F.expr("(next_value - value) / (abs(next_value) + abs(value))")
    return splits.where(gain > 0).orderBy(
        gain.desc(), gap_width.desc(), "feature", "value", "operator"
    )


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of a gap, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )
