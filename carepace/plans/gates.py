"""Data quality gates that run after each layer. Findings are persisted so that every result can be audited."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy
from carepace.functions.dates import instant
from carepace.functions.text import any_missing
from carepace.operators.pacing import week_totals
from carepace.quality.bronze import INTAKE_KEYS, OUTCOME_KEYS, bronze_checks
from carepace.quality.checks import (
    Check,
    Severity,
    all_violations,
    blocked_campaigns,
    violation_counts,
)
from carepace.quality.gold import gold_checks
from carepace.quality.silver import silver_checks
from carepace.session import materialize, releasing_steps, run_concurrently
from carepace.sources import catalog
from carepace.sources.catalog import TableSpec
from carepace.sources.inline import create_inline_table
from carepace.sources.warehouse import Warehouse, derive_stable_label


@dataclass(frozen=True)
class GateResult:
    """The persisted result of a quality gate: one finding per rule, including rules with no violations."""

    findings: DataFrame

    def halts(self) -> bool:
        """Return whether any halting rule was violated."""
        return not self.findings.where("halts").isEmpty()


@dataclass(frozen=True)
class LedgerGateResult(GateResult):
    """The result of the Gold gate. Includes a snapshot of the violating rows, because the ledger is mutable."""

    violations: DataFrame

    def blocked_campaigns(self) -> DataFrame:
        """Return the campaigns blocked from sending. One campaign's violations never block another."""
        return blocked_campaigns(self.violations)


def run_bronze_gate(warehouse: Warehouse, run_time: datetime) -> GateResult:
    """Validate the raw feeds and copy rows with missing keys to quarantine tables. Bronze is not modified."""

    def quarantine(
        source_spec: TableSpec, keys: Sequence[str], quarantine_spec: TableSpec
    ) -> None:
        source_table = warehouse[source_spec]
        quarantine_table = warehouse[quarantine_spec]
        if quarantine_table.is_at(source_label := derive_stable_label(source_table)):
            return
        if (
            new_rows := source_table.read_appended_since(quarantine_table.last_label())
        ) is None:
            quarantine_table.replace(
                source_table.read().where(any_missing(*keys)), source_label
            )
        else:
            quarantine_table.append(new_rows.where(any_missing(*keys)), source_label)

    label = derive_stable_label(run_time, *warehouse.bronze())
    gate_result, *_ = run_concurrently(
        warehouse.spark,
        lambda: _evaluate_rules(
            warehouse,
            "bronze",
            run_time,
            label,
            lambda: bronze_checks(warehouse.feeds()),
        ),
        lambda: quarantine(catalog.INTAKE, INTAKE_KEYS, catalog.QUARANTINED_INTAKE),
        lambda: quarantine(
            catalog.RAW_OUTCOMES, OUTCOME_KEYS, catalog.QUARANTINED_OUTCOMES
        ),
    )
    return gate_result


def run_silver_gate(warehouse: Warehouse, run_time: datetime) -> GateResult:
    """Validate the three Silver tables. Gold must not run if a halting rule is violated."""
    tables = [warehouse[spec] for spec in catalog.SILVER]

    def build_checks() -> list[Check]:
        return silver_checks(*(table.read() for table in tables))

    return _evaluate_rules(
        warehouse,
        "silver",
        run_time,
        derive_stable_label(run_time, *tables),
        build_checks,
    )


def run_gold_gate(
    warehouse: Warehouse, run_time: datetime, policy: Policy = DEFAULT_POLICY
) -> LedgerGateResult:
    """Validate the full ledger against the calendar and the scores. Blocked campaigns must not send."""
    ledger, weeks, scores = (
        warehouse[spec] for spec in (catalog.LEDGER, catalog.WEEKS, catalog.SCORES)
    )
    violations = warehouse[catalog.VIOLATIONS]
    label = derive_stable_label(run_time, policy, ledger, weeks, scores)

    def build_checks() -> list[Check]:
        totals = materialize(week_totals(weeks.read(), ledger.read()))
        return gold_checks(ledger.read(), totals, scores.read(), policy)

    def write_and_count_violations(checks: Sequence[Check]) -> dict[str, int]:
        violating_rows = all_violations(checks).withColumns(
            {"layer": F.lit("gold"), "checked_at": instant(run_time)}
        )
        violations.append(violating_rows, label)
        return dict(violations.read_labelled(label).groupBy("rule").count().collect())

    with releasing_steps(warehouse.spark):
        gate_result = _evaluate_rules(
            warehouse, "gold", run_time, label, build_checks, write_and_count_violations
        )
    return LedgerGateResult(gate_result.findings, violations.read_labelled(label))


def _evaluate_rules(
    warehouse: Warehouse,
    layer: str,
    run_time: datetime,
    label: str,
    build_checks: Callable[[], Sequence[Check]],
    count_violations: Callable[[Sequence[Check]], dict[str, int]] = violation_counts,
) -> GateResult:
    """Evaluate a layer's rules in one query, reusing the findings if this run already checked the same tables."""
    findings = warehouse[catalog.FINDINGS]
    if not findings.has(label):
        checks = build_checks()
        counts = Counter(count_violations(checks))
        rows = [
            (
                layer,
                run_time,
                rule,
                severity,
                counts[rule],
                severity == Severity.HALT and counts[rule] > 0,
            )
            for rule, severity, *_ in checks
        ]
        findings.append(
            create_inline_table(warehouse.spark, rows, catalog.FINDINGS.schema), label
        )
    return GateResult(findings.read_labelled(label).drop("layer", "checked_at"))
