"""Data quality suites whose rules are defined as rows of a table.

Individual rules are not compiled into expressions, so the query plan does not grow with the number of rules. A single
pass counts the values that could violate a rule, and joins then determine how many of those each rule accepts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillhouse.functions.events import has
from tillhouse.operators.joins import lookup
from tillhouse.operators.quality import Rule, rule_passed
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.literal import create_dataframe
from tillhouse.sources.scratch import materialize

_RULE_KINDS = ("not_null", "in_set", "between")
_CHECK_KEYS = ["field_name", "rule_kind"]


def build_suite_report(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule, with its suite's result in ``suite_passed``. Invalid rules fail with a null count."""
    check_keys = rules.filter(
        col("field_name").isin(df.columns) & col("rule_kind").isin(*_RULE_KINDS)
    ).select(_CHECK_KEYS)
    checks = [Rule("", *check) for check in check_keys.distinct().collect()]
    checks = [check for check in checks if check.broken(df.schema) is not None]
    value_counts = materialize(_count_checked_values(df, checks))

    valid_checks = create_dataframe(
        df.sparkSession,
        [(check.field, check.kind) for check in checks],
        check_keys.schema,
    )
    candidate_counts = (
        value_counts.unionByName(valid_checks, allowMissingColumns=True)
        .groupBy(_CHECK_KEYS)
        .agg(_sum_counts("suspects"))
    )
    matches = _count_in_set_matches(value_counts, rules).union(
        _count_in_range_matches(value_counts, rules)
    )
    accepted_counts = matches.groupBy("rule_id").agg(_sum_counts("accepted"))
    unexpected_count = col("suspects") - greatest("accepted", lit(0))
    rule_results = (
        lookup(
            rules.join(accepted_counts, "rule_id", "left"),
            candidate_counts,
            _CHECK_KEYS,
            "left",
        )
        .withColumns(
            {
                "element_count": lit(df.count()).cast("long"),
                "unexpected_count": unexpected_count,
            }
        )
        .select(
            "rule_id",
            "suite_name",
            *_CHECK_KEYS,
            "element_count",
            "unexpected_count",
            rule_passed().alias("success")
        )
    )
    suite_results = rule_results.groupBy("suite_name").agg(
        bool_and("success").alias("suite_passed")
    )
    return lookup(rule_results, suite_results, ["suite_name"])


def _sum_counts(alias: str) -> Column:
    return coalesce(F.sum("count"), lit(0)).alias(alias)


def _count_checked_values(df: DataFrame, checks: list[Rule]) -> DataFrame:
    """Count nulls for ``not_null``, each ``text`` value for ``in_set``, and each ``number`` value for ``between``."""

    def build_value_struct(check: Rule) -> Column:
        text, number = (
            check.value() if check.kind == kind else lit(None)
            for kind in ("in_set", "between")
        )
        value_struct = struct(
            lit(check.field),
            lit(check.kind),
            text.cast("string"),
            number.cast("double"),
        )
        return when(
            check.value().isNull() == (check.kind == "not_null"),
            value_struct.cast(value_schema),
        )

    value_schema = (
        "struct<field_name: string, rule_kind: string, text: string, number: double>"
    )
    values = df.select(
        inline(array(lit(None).cast(value_schema), *map(build_value_struct, checks)))
    ).filter(has("rule_kind"))
    return values.groupBy(values.columns).count()


def _count_in_set_matches(value_counts: DataFrame, rules: DataFrame) -> DataFrame:
    allowed_values = rules.select(
        "rule_id", *_CHECK_KEYS, explode(array_distinct("value_set")).alias("text")
    )
    return allowed_values.join(value_counts, [*_CHECK_KEYS, "text"]).select(
        "rule_id", "count"
    )


def _count_in_range_matches(value_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return signed cumulative counts at each rule's lower and upper bounds, which sum to its in-range count."""
    bounds = create_map(
        *(
            lit(-1),
            coalesce("min_value", lit(-math.inf)),
            lit(1),
            least("max_value", lit(math.inf)),
        )
    )
    bound_rows = rules.select(
        "rule_id",
        *_CHECK_KEYS,
        explode(bounds).alias("side", "number"),
        lit(0).alias("count")
    )
    values_and_bounds = value_counts.withColumn("side", lit(0)).unionByName(
        bound_rows, allowMissingColumns=True
    )
    range_rows = values_and_bounds.filter(col("rule_kind") == "between")
    cumulative_counts = with_running_totals(
        range_rows,
        ["field_name"],
        ["number", "side", "rule_id"],
        {"reached": col("count")},
    )
    return cumulative_counts.filter(col("side") != 0).select(
        "rule_id", (col("side") * col("reached")).alias("count")
    )
