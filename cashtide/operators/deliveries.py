"""Validate delivered files for loading into a ledger. Each file loads atomically, in ``file_id`` order."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from cashtide.conventions import REQUIRED_COLUMNS
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.constraints import (
    TYPED_COLUMNS,
    Rule,
    domain_rules,
    first_violation,
    length_rules,
    not_null_rules,
)
from cashtide.operators.postings import find_existing_rows, unknown_product_rule
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged
from cashtide.schemas import MOVEMENT_COLUMNS, PRODUCTS
from cashtide.sources.csv_records import LINE_KEY, parse_by_position

# Maximum number of conflicting (movement_id, file_id) pairs processed in one task; the rest are resolved with joins.
SWEEP_CLAIMS = 100_000


def validate_movement_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Parse ledger file lines into typed movements with ``is_header`` and ``fault`` (first violation or null)."""
    typed, rules = _parse_typed_lines(lines, MOVEMENT_COLUMNS)
    rules += [*domain_rules(), unknown_product_rule()]
    return _with_first_violation(
        enrich_with_product(typed, products), rules, MOVEMENT_COLUMNS
    )


def validate_product_lines(lines: DataFrame) -> DataFrame:
    """Parse product file lines into typed products with ``is_header`` and ``fault`` (first violation or null)."""
    return _with_first_violation(
        *_parse_typed_lines(lines, PRODUCTS.names), PRODUCTS.names
    )


def classify_files(validated_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file in the output of :func:`validate_movement_lines`. Stage that input, as it is read repeatedly.

    ``status`` is ``invalid`` if any line fails validation; ``duplicate_key`` if an id is duplicated within the file or
    exists in the ledger or an earlier loaded file; and otherwise ``loaded``. ``reason`` explains the rejection.
    """
    file_stats = staged(
        validated_lines.groupBy("file_id").agg(
            expr("count(*) - 1 AS n_records"),
            expr("sum(amount) FILTER (WHERE NOT is_header) AS amount"),
            expr(
                "min_by('line ' || line_no || ', ' || fault, line_no) FILTER (WHERE fault IS NOT NULL) AS fault"
            ),
        )
    )
    data_rows = validated_lines.filter("NOT is_header").select(*LINE_KEY, "movement_id")
    valid_rows = join_lookup(
        data_rows,
        file_stats.filter("fault IS NULL").select("file_id"),
        ["file_id"],
        "left_semi",
    )
    conflicts = _find_primary_key_conflicts(
        staged(valid_rows.groupBy("movement_id", "file_id").count()), ledger
    )
    return file_stats.join(conflicts, "file_id", "left").selectExpr(
        "file_id",
        "CASE WHEN fault IS NOT NULL THEN 'invalid' WHEN clash IS NOT NULL THEN 'duplicate_key' ELSE 'loaded' END"
        " AS status",
        "n_records",
        "CAST(IF(coalesce(fault, clash) IS NULL, coalesce(amount, 0), 0) AS DECIMAL(38, 2)) AS amount_loaded",
        "coalesce(fault, clash) AS reason",
    )


def find_conflicting_files(file_keys: DataFrame) -> DataFrame:
    """Find files that share an id with an earlier accepted file, given distinct ``(movement_id, file_id)`` pairs.

    A rejected file does not block later files, so each result depends on earlier ones. Each iteration accepts the
    files that are earliest for all their ids and rejects those that conflict with them. On a long chain of overlaps
    this resolves only two files, so each iteration also processes a bounded batch of the earliest pairs sequentially.
    This is safe because later files cannot affect earlier ones.
    """
    file_keys = staged(_find_shared_ids(file_keys))
    rejected_batches = []
    while file_keys.count() > SWEEP_CLAIMS:
        first_file_per_id = file_keys.groupBy("movement_id").agg(
            F.min("file_id").alias("rival")
        )
        dependencies = join_lookup(
            file_keys, first_file_per_id, ["movement_id"]
        ).filter("rival < file_id")
        dependencies = staged(dependencies.select("file_id", "rival").distinct())
        dependent_files = dependencies.select("file_id").distinct()
        rejected_files = join_lookup(
            dependencies, dependent_files.toDF("rival"), ["rival"], "left_anti"
        ).select("file_id")
        earliest_keys = file_keys.orderBy("file_id", "movement_id").limit(SWEEP_CLAIMS)
        rejected_batches.append(
            staged(
                rejected_files.union(
                    _resolve_conflicts_sequentially(earliest_keys)
                ).distinct()
            )
        )
        unresolved_files = dependent_files.join(
            rejected_batches[-1], "file_id", "left_anti"
        )
        file_keys = staged(
            _find_shared_ids(
                join_lookup(file_keys, unresolved_files, ["file_id"], "left_semi")
            )
        )
    return reduce(
        DataFrame.union, rejected_batches, _resolve_conflicts_sequentially(file_keys)
    )


def _find_primary_key_conflicts(key_counts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``(file_id, clash)`` for files that violate the primary key, given the row ``count`` per file and id."""
    duplicates = key_counts.filter("count > 1").selectExpr(
        "file_id", "'id ' || movement_id || ' repeats' AS clash"
    )
    existing_ids = find_existing_rows(
        ledger.select("movement_id"), key_counts.select("movement_id").distinct()
    )
    ledger_conflicts = join_lookup(
        key_counts, existing_ids, ["movement_id"], "left_semi"
    )
    ledger_conflicts = ledger_conflicts.selectExpr(
        "file_id", "'id ' || movement_id || ' is already stored' AS clash"
    )
    rejected_files = staged(
        duplicates.union(ledger_conflicts)
        .groupBy("file_id")
        .agg(F.min("clash").alias("clash"))
    )
    candidate_keys = join_lookup(
        key_counts.drop("count"),
        rejected_files.select("file_id"),
        ["file_id"],
        "left_anti",
    )
    return rejected_files.union(
        find_conflicting_files(candidate_keys).withColumn(
            "clash", lit("an id is in an earlier file")
        )
    )


def _find_shared_ids(file_keys: DataFrame) -> DataFrame:
    """Keep the rows whose id is in multiple files. For ids in exactly two files, keep one id per file pair."""
    id_stats = file_keys.groupBy("movement_id").agg(
        count("*").alias("n_files"),
        F.min("file_id").alias("earlier"),
        F.max("file_id").alias("later"),
    )
    id_stats = staged(id_stats.filter("n_files > 1"))
    pairwise_conflicts = (
        id_stats.filter("n_files = 2")
        .groupBy("earlier", "later")
        .agg(F.min("movement_id").alias("movement_id"))
    )
    multiway_conflicts = join_lookup(
        file_keys,
        id_stats.filter("n_files > 2").select("movement_id"),
        ["movement_id"],
        "left_semi",
    )
    return multiway_conflicts.unionByName(
        pairwise_conflicts.selectExpr(
            "movement_id", "explode(array(earlier, later)) AS file_id"
        )
    )


def _resolve_conflicts_sequentially(file_keys: DataFrame) -> DataFrame:
    """Compute :func:`find_conflicting_files` in one task for at most ``SWEEP_CLAIMS`` rows, in file order."""

    def find_rejected_files(keys_table: pa.Table) -> pa.Table:
        files = (
            keys_table.group_by("file_id")
            .aggregate([("movement_id", "list")])
            .sort_by("file_id")
        )
        accepted_ids, rejected_mask = set(), []
        for ids in files["movement_id_list"].to_pylist():
            rejected_mask.append(not accepted_ids.isdisjoint(ids))
            if not rejected_mask[-1]:
                accepted_ids.update(ids)
        return files.select(["file_id"]).filter(rejected_mask)

    return file_keys.groupBy().applyInArrow(
        find_rejected_files, file_keys.select("file_id").schema
    )


def _parse_typed_lines(
    lines: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[Rule]]:
    """Return the lines parsed by position and cast, plus the rules all tables share. The first column is the key."""
    type_specs = {
        column: TYPED_COLUMNS[column] for column in columns if column in TYPED_COLUMNS
    }
    parsed_columns = {
        column: parser(column) for column, (_, parser) in type_specs.items()
    }
    not_null_flags = {f"has_{column}": isnotnull(column) for column in type_specs}
    rules = [
        Rule("record", "quoting", isnull("n_fields")),
        Rule("record", "field_count", expr(f"n_fields != {len(columns)}")),
        *[
            Rule(column, rule_name, expr(f"has_{column} AND {column} IS NULL"))
            for column, (rule_name, _) in type_specs.items()
        ],
        *not_null_rules(
            [columns[0], *(column for column in columns if column in REQUIRED_COLUMNS)]
        ),
        *length_rules(columns),
    ]
    return (
        parse_by_position(lines, columns).withColumns(parsed_columns | not_null_flags),
        rules,
    )


def _with_first_violation(
    typed: DataFrame, rules: Sequence[Rule], columns: Sequence[str]
) -> DataFrame:
    violation = when(~col("is_header"), first_violation(rules))
    return typed.select(*LINE_KEY, "is_header", violation.alias("fault"), *columns)
