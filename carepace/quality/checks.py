"""Data quality rule types, severity levels, and batched rule evaluation using shared table scans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.operators.relational import find_duplicate_keys


class Severity:
    """``HALT`` blocks sending, ``QUARANTINE`` copies violating rows to quarantine, and ``WARN`` only reports them."""

    HALT = "halt"
    QUARANTINE = "quarantine"
    WARN = "warn"


@dataclass(frozen=True)
class RowRule:
    """Row-level rule that returns the ``shown`` columns of each row matching the ``broken`` predicate."""

    broken: Callable[[], Column]
    shown: Sequence[str]

    def __call__(self, table: DataFrame) -> DataFrame:
        return table.where(self.broken()).select(*self.shown)


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness rule that returns one violation per duplicated value of ``keys``. Nulls are treated as equal."""

    keys: tuple[str, ...]
    count_name: str = "dup_count"

    def __call__(self, table: DataFrame) -> DataFrame:
        return find_duplicate_keys(table, self.keys, self.count_name)


class Check(NamedTuple):
    """An unevaluated rule bound to a table. If ``test`` is omitted, every row of ``table`` is a violation."""

    rule: str
    severity: str
    table: DataFrame
    test: RowRule | UniqueRule | None = None


def all_violations(checks: Sequence[Check]) -> DataFrame:
    """Return every violation as a JSON ``record``, with its campaign ID if the rule reports one.

    Row rules on the same table share a single scan.
    """

    def build_violation_struct(check: Check) -> Column:
        campaign_id = (
            F.col("campaign_id")
            if "campaign_id" in check.test.shown
            else F.lit(None).cast("string")
        )
        record = F.to_json(
            F.struct(*check.test.shown),
            {"ignoreNullFields": "false", "timeZone": "UTC"},
        )
        fields = {
            "rule": F.lit(check.rule),
            "severity": F.lit(check.severity),
            "campaign_id": campaign_id,
        }
        columns = [
            value.alias(name) for name, value in (fields | {"record": record}).items()
        ]
        return F.when(check.test.broken(), F.struct(*columns))

    def find_violations(group: list[Check]) -> DataFrame:
        invalid_rows = group[0].table.where(
            reduce(lambda acc, x: acc | x, (check.test.broken() for check in group))
        )
        return invalid_rows.select(
            F.inline(F.array(*map(build_violation_struct, group)))
        ).where(F.isnotnull("rule"))

    return reduce(
        DataFrame.union,
        map(find_violations, _group_by_table(map(_to_row_check, checks))),
    )


def violation_counts(checks: Sequence[Check]) -> dict[str, int]:
    """Count violations per rule, using one scan per table and a single final aggregation."""

    def count_violations(group: list[Check]) -> DataFrame:
        table = group[0].table
        unique_check = next(
            (check for check in group if isinstance(check.test, UniqueRule)), None
        )
        if not unique_check:
            return table.select(
                *(check.test.broken().cast("long").alias(check.rule) for check in group)
            )
        counts = [
            F.count_if(check.test.broken()).alias(check.rule)
            for check in group
            if check is not unique_check
        ]
        duplicate_flag = (F.count("*") > 1).cast("long").alias(unique_check.rule)
        return (
            table.groupBy(*unique_check.test.keys)
            .agg(duplicate_flag, *counts)
            .drop(*unique_check.test.keys)
        )

    prepared_checks, keyed_table_ids = [], set()
    for check in checks:
        if (
            isinstance(check.test, UniqueRule)
            and id(check.table) not in keyed_table_ids
        ):
            keyed_table_ids.add(id(check.table))
            prepared_checks.append(check)
        else:
            prepared_checks.append(_to_row_check(check))
    partial_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(count_violations, _group_by_table(prepared_checks)),
    )
    return (
        partial_counts.agg(
            *(F.zeroifnull(F.sum(rule)).alias(rule) for rule in partial_counts.columns)
        )
        .first()
        .asDict()
    )


def blocked_campaigns(violations: DataFrame) -> DataFrame:
    """Return the campaigns blocked from sending, each with the ``HALT`` rules it violates."""
    halt_violations = violations.where(
        (F.col("severity") == Severity.HALT) & F.isnotnull("campaign_id")
    )
    return halt_violations.groupBy("campaign_id").agg(
        F.sort_array(F.collect_set("rule")).alias("rules")
    )


def _to_row_check(check: Check) -> Check:
    if isinstance(check.test, RowRule):
        return check
    violations = check.test(check.table) if check.test else check.table
    return check._replace(
        table=violations, test=RowRule(lambda: F.lit(True), violations.columns)
    )


def _group_by_table(checks: Iterable[Check]) -> list[list[Check]]:
    groups: dict[int, list[Check]] = {}
    for check in checks:
        groups.setdefault(id(check.table), []).append(check)
    return list(groups.values())
