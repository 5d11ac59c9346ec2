"""Column expressions for rule-based row labeling."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `default` if none matches."""
    if not rules:
        return lit(default).cast("string")
    first_label, *remaining_labels = rules
    case_expr = when(rules[first_label], first_label)
    for label in remaining_labels:
        case_expr = case_expr.when(rules[label], label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules in order, or '' if none matches."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in rules.items()]
    )


def group_label(
    value: Column, groups: Mapping[str, Collection[str]], default: str
) -> Column:
    """Return the label of the first group containing `value`, or `default` if null or unmatched."""
    return first_matching_label(
        {label: value.isin(*members) for label, members in groups.items()}, default
    )
