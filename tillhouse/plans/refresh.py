"""Scheduled batch refresh: rebuild Silver, run the quality gate, then publish Gold."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.quality import (
    SILVER_RULES,
    Rule,
    build_rule_report,
    split_by_rules,
)
from tillhouse.operators.silver import clean, with_processed_at
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def passes_quality_gate(table: Table, rules: Sequence[Rule] = SILVER_RULES) -> bool:
    """Validate the stored table against every rule, log each result, and return whether all rules passed."""
    results = build_rule_report(table.read(), rules).collect()
    for result in results:
        level = logging.INFO if result.success else logging.WARNING
        log.log(
            level,
            "%s: %s of %d rows break it",
            result.rule_name,
            result.unexpected_count,
            result.element_count,
        )
    return all(result.success for result in results)


def refresh(
    bronze: DataFrame,
    warehouse: Warehouse,
    quarantine: Table | None = None,
    rules: Sequence[Rule] = SILVER_RULES,
    exact_buyers: bool = False,
    now: datetime | None = None,
) -> bool:
    """Rebuild and validate the Silver table, and publish Gold only if it passes. Return whether it passed.

    If a ``quarantine`` table is given, rows that violate a rule are written there instead of to Silver, so a few
    invalid rows don't block Gold. Every stage overwrites its output, so an interrupted run is safe to retry.
    """
    if quarantine is None:
        silver.rebuild(bronze, warehouse.silver, now)
    else:
        with cached(with_processed_at(clean(bronze), now)) as events:
            valid_rows, invalid_rows = split_by_rules(events, rules)
            run_concurrently(
                warehouse.spark,
                lambda: quarantine.replace(invalid_rows),
                lambda: silver.store(valid_rows, warehouse.silver),
            )

    passed = passes_quality_gate(warehouse.silver, rules)
    if passed:
        gold.publish(warehouse.silver.read(), warehouse, exact_buyers=exact_buyers)
    return passed
