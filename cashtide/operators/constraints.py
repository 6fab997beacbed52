"""Constraint checks that report the rows a load into the stored tables would reject.

Unlike cleaning, which repairs or drops rows, these checks are read-only and compare raw strings exactly. Each returns
the offending row's ``row_key`` and the violated rule. Nulls pass every rule except the explicit null checks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from cashtide.conventions import ALLOWED_VALUES, REQUIRED_COLUMNS, TEXT_LIMITS
from cashtide.functions.parsing import parse_amount, parse_date, parse_integer
from cashtide.scaling.joins import join_lookup

ROW_KEY = ("ingest_order",)
# Rule name and parser for each non-string column.
TYPED_COLUMNS = {
    "movement_id": ("integer", parse_integer),
    "value_date": ("date", parse_date),
    "product_id": ("integer", parse_integer),
    "amount": ("amount", parse_amount),
}


class Rule(NamedTuple):
    """A constraint on one column; ``broken`` is true for the rows that violate it."""

    column: str
    name: str
    broken: Column


def is_too_long(column: str) -> Column:
    """Check whether a string exceeds its length limit. Trailing spaces are ignored, as in a SQL ``VARCHAR``."""
    limit = TEXT_LIMITS[column]
    # Counting code points scans the string; the cheap byte length check short-circuits for most rows.
    return expr(
        f"octet_length({column}) > {limit} AND length(rtrim({column})) > {limit}"
    )


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    """Build a not-null rule for each of ``columns``."""
    return [Rule(column, "not_null", isnull(column)) for column in columns]


def domain_rules(allowed: Mapping[str, Sequence[str]] = ALLOWED_VALUES) -> list[Rule]:
    """Build rules that restrict each column in ``allowed`` to its listed values."""
    return [
        Rule(column, "domain", ~col(column).isin(*values))
        for column, values in allowed.items()
    ]


def length_rules(columns: Sequence[str]) -> list[Rule]:
    """Build a maximum length rule for each of ``columns`` that has a limit."""
    return [
        Rule(column, "length", is_too_long(column))
        for column in columns
        if column in TEXT_LIMITS
    ]


def type_rules(columns: Sequence[str]) -> list[Rule]:
    """Build rules that require each typed column in ``columns`` to parse as its target type."""
    return [
        Rule(column, rule_name, isnotnull(column) & isnull(parser(column)))
        for column, (rule_name, parser) in TYPED_COLUMNS.items()
        if column in columns
    ]


def first_violation(rules: Sequence[Rule]) -> Column:
    """Return ``column: rule`` for the first rule a row violates, or null if it passes all of them."""
    return coalesce(
        *[when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules]
    )


def find_violations(
    df: DataFrame, rules: Sequence[Rule], row_key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Return one row per input row and violated rule, with ``column_name``, ``rule`` and ``raw_value``."""
    stack_args = [
        arg
        for rule in rules
        for arg in (lit(rule.column), lit(rule.name), rule.column, rule.broken)
    ]
    rule_results = stack(lit(len(rules)), *stack_args).alias(
        "column_name", "rule", "raw_value", "broken"
    )
    invalid_rows = df.filter(reduce(or_, [rule.broken for rule in rules]))
    return invalid_rows.select(*row_key, rule_results).filter("broken").drop("broken")


def check_not_null(
    raw: DataFrame,
    columns: Sequence[str] | None = None,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Report nulls in ``columns``, which defaults to the required columns present in ``raw``."""
    required = columns or [
        column for column in REQUIRED_COLUMNS if column in raw.columns
    ]
    as_strings = raw.withColumns(
        {
            column: col(column).cast("string")
            for column in required
            if column not in row_key
        }
    )
    return find_violations(as_strings, not_null_rules(required), row_key).drop(
        "raw_value"
    )


def check_domain(
    raw: DataFrame,
    allowed: Mapping[str, Sequence[str]] = ALLOWED_VALUES,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Report values that are not in their column's ``allowed`` list."""
    return find_violations(raw, domain_rules(allowed), row_key)


def check_types(raw: DataFrame, row_key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Report unparseable ids, dates and amounts, and values over their length limit, in an all-string table."""
    return find_violations(
        raw, type_rules(raw.columns) + length_rules(raw.columns), row_key
    )


def check_primary_key(
    raw: DataFrame, key: str, row_key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Report rows with a null key and every occurrence of a duplicate key, comparing keys as integers."""
    parsed_keys = raw.select(
        *row_key, col(key).alias("raw_value"), parse_integer(key).alias("key")
    )
    duplicate_keys = (
        parsed_keys.groupBy("key").count().filter("count > 1").select("key")
    )
    duplicates = join_lookup(
        parsed_keys, duplicate_keys, ["key"], "left_semi"
    ).withColumn("rule", lit("repeated_key"))
    null_keys = parsed_keys.filter("raw_value IS NULL").withColumn(
        "rule", lit("null_key")
    )
    return duplicates.unionByName(null_keys).select(*row_key, "rule", "raw_value")


def check_foreign_key(
    raw: DataFrame, products: DataFrame, row_key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Report rows whose product id is a valid integer but is not in the catalogue."""
    references = raw.select(
        *row_key, parse_integer("product_id").alias("product_id")
    ).filter("product_id IS NOT NULL")
    unmatched = join_lookup(
        references, products.select("product_id"), ["product_id"], "left_anti"
    )
    return unmatched.withColumn("rule", lit("foreign_key"))
