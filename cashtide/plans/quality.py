"""Pre-load constraint checks and data quality review queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashtide.operators import constraints, review
from cashtide.operators.cleaning import clean_movements
from cashtide.plans import sql
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables, stream_table
from cashtide.streaming.raw_rows import live_quality_monitor


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in both raw exports."""

    def check(raw_df: DataFrame) -> DataFrame:
        return constraints.check_primary_key(
            raw_df, "movement_id" if "movement_id" in raw_df.columns else "product_id"
        )

    return _check_both_exports(spark, folder, check)


CHECK_PRIMARY_KEYS_SQL = f"""
    SELECT table_name, ingest_order,
           CASE WHEN raw_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule, raw_value
    FROM (SELECT 'raw_movements' AS table_name, ingest_order, movement_id AS raw_value FROM raw_movements
          UNION ALL SELECT 'raw_products', ingest_order, product_id FROM raw_products)
    QUALIFY raw_value IS NULL
         OR count({sql.parse_integer("raw_value")}) OVER (PARTITION BY table_name, {sql.parse_integer("raw_value")}) > 1"""


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find null dates, amounts and product names in both raw exports."""
    return _check_both_exports(spark, folder, constraints.check_not_null)


_CELLS = f"""
    SELECT 'raw_movements' AS table_name, ingest_order, column_name, raw_value
    FROM raw_movements UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({sql.LEDGER_COLUMNS}))
    UNION ALL SELECT 'raw_products', ingest_order, column_name, raw_value
    FROM raw_products UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (product_id, product_name))"""

CHECK_REQUIRED_VALUES_SQL = f"""
    SELECT table_name, ingest_order, column_name, 'not_null' AS rule
    FROM ({_CELLS}) WHERE raw_value IS NULL AND column_name IN ('value_date', 'amount', 'product_name')"""


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find directions and currencies outside the ledger's allowed values."""
    return constraints.check_domain(read_table(spark, folder, "raw_movements"))


CHECK_DOMAINS_SQL = f"""
    SELECT ingest_order, column_name, 'domain' AS rule, raw_value FROM ({_CELLS})
    WHERE column_name = 'direction' AND raw_value NOT IN ('ingreso', 'egreso')
       OR column_name = 'currency' AND raw_value NOT IN ('PEN', 'USD')"""


def check_product_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw movements that reference a product missing from the stored catalogue."""
    return constraints.check_foreign_key(
        *read_tables(spark, folder, "raw_movements", "products")
    )


CHECK_PRODUCT_REFERENCES_SQL = f"""
    SELECT ingest_order, product_id, 'foreign_key' AS rule
    FROM (SELECT ingest_order, {sql.parse_integer("r.product_id")} AS product_id FROM raw_movements r)
    ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL"""


def check_types_and_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in both raw exports that violate their column's declared type or length."""
    return _check_both_exports(spark, folder, constraints.check_types)


CHECK_TYPES_AND_LENGTHS_SQL = f"""
    SELECT table_name, ingest_order, column_name,
           CASE WHEN column_name IN ('movement_id', 'product_id') AND {sql.parse_integer("raw_value")} IS NULL THEN 'integer'
                WHEN column_name = 'value_date' AND {sql.parse_date("raw_value")} IS NULL THEN 'date'
                WHEN column_name = 'amount' AND {sql.parse_amount("raw_value")} IS NULL THEN 'amount'
                WHEN length(rtrim(raw_value, ' ')) > CASE column_name
                    WHEN 'direction' THEN 10 WHEN 'currency' THEN 3 WHEN 'counterparty' THEN 50
                    WHEN 'description' THEN 100 WHEN 'product_name' THEN 50 END THEN 'length' END AS rule,
           raw_value
    FROM ({_CELLS}) WHERE raw_value IS NOT NULL AND rule IS NOT NULL"""


def duplicate_id_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate IDs, including conflicting versions and movements lost to an invalid first occurrence."""
    return review.duplicate_id_review(read_table(spark, folder, "raw_movements"))


DUPLICATE_ID_REVIEW_SQL = f"""
    SELECT id AS movement_id, count(*) AS n_copies,
           count(DISTINCT [value_date, product_id, direction, amount, currency, counterparty, description])
               AS n_versions,
           min(ingest_order) AS first_ingest_order,
           coalesce(min(ingest_order) FILTER (usable) > min(ingest_order), false) AS lost
    FROM (SELECT *, {sql.parse_whole_number("movement_id")} AS id,
                 NOT {sql.INCOMPLETE} AND {sql.parse_date("value_date")} IS NOT NULL AND {sql.parse_amount("amount")} IS NOT NULL
                     AS usable
          FROM raw_movements)
    WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""


def label_spelling_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per raw direction and currency value, with the normalised value and whether it is allowed."""
    return review.label_spelling_census(read_table(spark, folder, "raw_movements"))


LABEL_SPELLING_CENSUS_SQL = f"""
    SELECT 'direction' AS column_name, direction AS raw_value, {sql.strip_whitespace("lower(direction)")} AS clean_value,
           clean_value IN ('ingreso', 'egreso') AS allowed, count(*) AS n_rows
    FROM raw_movements WHERE direction IS NOT NULL GROUP BY direction
    UNION ALL
    SELECT 'currency', currency, {sql.strip_whitespace("upper(currency)")} AS clean_value,
           clean_value IN ('PEN', 'USD'), count(*)
    FROM raw_movements WHERE currency IS NOT NULL GROUP BY currency"""


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count incomplete rows, invalid labels, invalid dates and late rows in the raw stream by arrival date."""
    monitor = live_quality_monitor(stream_table(spark, folder, "raw_movements"))
    return monitor.catch_up(create_scratch_folder(spark, "live-quality")).read(
        "daily_quality"
    )


STREAM_QUALITY_MONITOR_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS n_rows, count(*) FILTER ({sql.INCOMPLETE}) AS n_incomplete,
           count(*) FILTER (direction NOT IN ('ingreso', 'egreso') OR currency NOT IN ('PEN', 'USD')) AS n_bad_label,
           count(value_date) - count({sql.parse_date("value_date")}) AS n_bad_date,
           count(*) FILTER ({sql.parse_date("value_date")} < received_at::DATE) AS n_late
    FROM raw_movements GROUP BY 1"""


def suspected_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored movements that appear to be booked twice under different IDs."""
    return review.suspected_double_bookings(read_table(spark, folder, "movements"))


SUSPECTED_DOUBLE_BOOKINGS_SQL = """
    SELECT movement_id, lag(movement_id) OVER alike AS previous_id, value_date,
           (value_date - lag(value_date) OVER alike)::INT AS days_apart, counterparty, amount
    FROM movements WHERE counterparty IS NOT NULL AND amount <> 0
    WINDOW alike AS (PARTITION BY counterparty, product_id, direction, currency, amount
                     ORDER BY value_date, movement_id)
    QUALIFY days_apart <= 3"""


def export_database_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the cleaned export with the stored ledger and return all discrepancies."""
    raw_df, stored_df = read_tables(spark, folder, "raw_movements", "movements")
    return review.reconcile(clean_movements(raw_df), stored_df)


_DIFFERING = ", ".join(
    f"CASE WHEN e.{name} IS DISTINCT FROM d.{name} THEN '{name}' END"
    for name in review.RECONCILED_COLUMNS
)

EXPORT_DATABASE_RECONCILIATION_SQL = f"""
    WITH e AS (SELECT * FROM ({sql.clean_ledger()}) WHERE movement_id IS NOT NULL)
    SELECT movement_id, 'different' AS status, concat_ws(',', {_DIFFERING}) AS differing_columns,
           e.amount AS export_amount, d.amount AS database_amount
    FROM e JOIN movements d USING (movement_id) WHERE differing_columns <> ''
    UNION ALL SELECT movement_id, 'only_export', NULL, amount, NULL FROM e ANTI JOIN movements USING (movement_id)
    UNION ALL SELECT movement_id, 'only_database', NULL, NULL, amount FROM movements ANTI JOIN e USING (movement_id)"""


def _check_both_exports(
    spark: SparkSession, folder: str, check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    movement_violations_df, product_violations_df = (
        check(read_table(spark, folder, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("raw_movements", "raw_products")
    )
    return movement_violations_df.union(product_violations_df)
