"""Declarative data-quality rules, evaluated per partition with one aggregation per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.joins import union_all
from crashlake.operators.reshape import explode_records


@dataclass(frozen=True)
class Rule:
    """An expectation on one column. ``holds`` is a SQL predicate; rows for which it is null are not checked.

    ``per_thousand`` is the maximum allowed violation rate. ``since`` is the first partition the rule applies to.
    With ``on_copies``, the rule is evaluated once per distinct value, with its row count available as ``copies``.
    """

    column: str
    description: str
    holds: str
    per_thousand: int = 0
    since: int | None = None
    on_copies: bool = False


def not_null(column: str, since: int | None = None) -> Rule:
    """Expect the column to contain no nulls."""
    return Rule(column, "not null", f"`{column}` IS NOT NULL", since=since)


def between(column: str, low: int, high: int, per_thousand: int = 0) -> Rule:
    """Expect values to be between ``low`` and ``high``, inclusive."""
    return Rule(
        column,
        f"between {low} and {high}",
        f"`{column}` BETWEEN {low} AND {high}",
        per_thousand,
    )


def one_of(column: str, allowed_values: Sequence[int | str]) -> Rule:
    """Expect every value to be in ``allowed_values``."""
    values_sql = ", ".join(map(repr, allowed_values))
    return Rule(column, f"one of {values_sql}", f"`{column}` IN ({values_sql})")


def unique(column: str) -> Rule:
    """Expect values to be unique. Every row with a duplicated value counts as a violation."""
    return Rule(
        column, "unique", f"if(`{column}` IS NULL, NULL, copies = 1)", on_copies=True
    )


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], partition_col: str
) -> DataFrame:
    """Return ``column_name``, ``rule``, ``checked``, ``unexpected`` and ``success`` for each partition and rule.

    All row-level rules share one scan and shuffle only their counts. A uniqueness rule also shuffles its column,
    after partial aggregation within each task.
    """
    row_rules = [rule for rule in rules if not rule.on_copies]
    count_dfs = (
        [_count_violations(df, row_rules, partition_col, "1")] if row_rules else []
    )
    for rule in rules:
        if rule.on_copies:
            value_counts = df.groupBy(partition_col, rule.column).agg(
                F.count("*").alias("copies")
            )
            count_dfs.append(
                _count_violations(value_counts, [rule], partition_col, "copies")
            )

    applicable_df = union_all(count_dfs).filter(
        F.isnull("since") | (F.col(partition_col) >= F.col("since"))
    )
    success = F.col("unexpected") * 1000 <= F.col("checked") * F.col("per_thousand")
    return applicable_df.withColumn("success", success).drop("since", "per_thousand")


def _count_violations(
    df: DataFrame, rules: Sequence[Rule], partition_col: str, weight_sql: str
) -> DataFrame:
    count_aggs, records = [], []
    for index, rule in enumerate(rules):
        count_aggs.append(
            F.expr(
                f"sum(if(({rule.holds}) IS NULL, 0, {weight_sql})) AS checked_{index}"
            )
        )
        count_aggs.append(
            F.expr(
                f"sum(if(({rule.holds}) IS FALSE, {weight_sql}, 0)) AS unexpected_{index}"
            )
        )
        records.append(
            {
                "column_name": rule.column,
                "rule": rule.description,
                "checked": F.col(f"checked_{index}"),
                "unexpected": F.col(f"unexpected_{index}"),
                "per_thousand": rule.per_thousand,
                "since": rule.since,
            }
        )
    return (
        df.groupBy(partition_col)
        .agg(*count_aggs)
        .select(partition_col, explode_records(records))
    )
