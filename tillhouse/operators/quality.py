"""Data quality rules, all evaluated in a single pass over the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from tillhouse.schemas import EVENT_TYPES


@dataclass(frozen=True)
class Rule:
    """A column-level expectation: ``not_null``, ``in_set`` or ``between``. Only ``not_null`` rejects nulls."""

    name: str
    field: str
    kind: str
    allowed: Sequence[str | None] = ()
    minimum: float | None = None
    maximum: float | None = None

    def value(self) -> Column:
        return col("`" + self.field.replace("`", "``") + "`")

    def broken(self, schema: StructType) -> Column | None:
        """Return a predicate for rows that violate the rule, or ``None`` if it is incompatible with ``schema``."""
        if self.field not in schema.names:
            return None
        value = self.value()
        data_type = schema[self.field].dataType
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "in_set" and isinstance(data_type, StringType):
            return value.isNotNull() & ~value.isin(
                [entry for entry in self.allowed if entry is not None]
            )
        if self.kind == "between" and isinstance(data_type, NumericType):
            # Comparing with a missing bound yields null, which never counts as a violation.
            return (
                isnan(value) | (value < lit(self.minimum)) | (value > lit(self.maximum))
            )
        return None


SILVER_RULES = (
    Rule("event_id_not_null", "event_id", "not_null"),
    Rule("event_timestamp_not_null", "event_timestamp", "not_null"),
    Rule("event_type_in_set", "event_type", "in_set", allowed=EVENT_TYPES),
    Rule("price_min_zero", "price", "between", minimum=0.0),
)


def rule_passed() -> Column:
    """Return a predicate for rules with zero violations. A rule that cannot be evaluated fails."""
    return col("unexpected_count").eqNullSafe(0)


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule and group. ``unexpected_count`` is null if the rule cannot be evaluated."""

    def build_rule_result(rule: Rule) -> Column:
        is_violation = rule.broken(df.schema)
        unexpected_count = (
            lit(None).cast("long") if is_violation is None else count_if(is_violation)
        )
        return struct(lit(rule.name), lit(rule.field), unexpected_count)

    rule_results = array(*map(build_rule_result, rules)).cast(
        "array<struct<rule_name: string, field_name: string, unexpected_count: bigint>>"
    )
    return (
        df.groupBy(*group_by)
        .agg(count("*").alias("element_count"), rule_results.alias("outcomes"))
        .select(*group_by, "element_count", inline("outcomes"))
        .select(
            *group_by,
            "rule_name",
            "field_name",
            "element_count",
            "unexpected_count",
            rule_passed().alias("success"),
        )
    )


def build_quality_gate_report(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> DataFrame:
    """Return one row per rule, with ``gate_passed`` indicating whether all rules passed."""
    return build_rule_report(df, rules).withColumn(
        "gate_passed", expr("bool_and(success) OVER ()")
    )


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows. Invalid rows list their ``failed_rules``, sorted by name."""
    checks = {rule.name: rule.broken(df.schema) for rule in rules}
    incompatible_rules = [
        name for name, is_violation in checks.items() if is_violation is None
    ]
    if incompatible_rules:
        raise ValueError(
            f"these rules don't fit the table's columns: {', '.join(incompatible_rules)}"
        )
    failure_labels = [when(checks[name], name) for name in sorted(checks)]
    is_valid = coalesce(*failure_labels, lit(None)).isNull()
    failed_rules = array_compact(array(*failure_labels)).cast("array<string>")
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "failed_rules", failed_rules
    )
