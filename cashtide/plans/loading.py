"""Reading, loading and exporting ledger CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.conventions import MISSING_TOKENS, MOVEMENT_HEADERS
from cashtide.jobs.corrections import MonthlyLedger
from cashtide.jobs.database import LedgerDatabase, compute_report_totals
from cashtide.jobs.export import export_ledger, read_export
from cashtide.jobs.intake import publish_raw_records
from cashtide.operators.postings import find_existing_rows
from cashtide.plans import counterparties, ledger, sql
from cashtide.scaling.scratch import create_scratch_folder
from cashtide.sources.tables import read_table, read_tables, table_path
from cashtide.streaming.csv_ingest import ingest_line_table


def csv_ledger_read(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the input files into string columns by header name, quarantining malformed lines.

    :func:`cashtide.sources.csv_files.read_movements_csv` reads a folder of CSV files in the same way.
    """
    lines_df = read_table(spark, folder, "movement_lines")
    return publish_raw_records(lines_df, create_scratch_folder(spark, "intake")).read(
        "raw_records"
    )


_BY_HEADER = ", ".join(
    f"CASE WHEN fields[list_position(names, '{header}')] NOT IN {MISSING_TOKENS}"
    f" THEN fields[list_position(names, '{header}')] END AS {column}"
    for header, column in MOVEMENT_HEADERS.items()
)
_READ_LINES = f"""
    SELECT file_id, line_no, is_header, line_text = '' AS is_empty,
           coalesce(len(fields) <= len(names), false) AS readable, {_BY_HEADER}
    FROM (SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_no) AS names FROM ({sql.SPLIT_LINES}))"""
_IS_RECORD = "readable AND NOT is_header AND NOT is_empty"

CSV_LEDGER_READ_SQL = f"SELECT file_id, line_no, {sql.LEDGER_COLUMNS} FROM ({_READ_LINES}) WHERE {_IS_RECORD}"


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the input files to a raw table as a stream and return line counts per file.

    :func:`cashtide.streaming.csv_ingest.ingest_csv_folder` is the same job for CSV files that land in a folder.
    """
    streaming_job = ingest_line_table(spark, folder)
    return (
        streaming_job.catch_up(create_scratch_folder(spark, "live-intake"))
        .read("files")
        .drop("n_joined")
    )


STREAM_CSV_INGEST_SQL = f"""
    SELECT file_id, count(*) FILTER ({_IS_RECORD}) AS n_records,
           count(*) FILTER (NOT (readable OR is_header OR is_empty)) AS n_set_aside,
           count(*) FILTER (is_empty AND NOT is_header) AS n_empty,
           count(*) FILTER ({_IS_RECORD} AND {sql.INCOMPLETE}) AS n_incomplete
    FROM ({_READ_LINES}) GROUP BY 1"""


def ledger_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input files into a copy of the ledger, enforcing its constraints, and return each file's status."""
    return (
        _create_ledger_copy(spark, folder)
        .load_movements(read_table(spark, folder, "movement_lines"))
        .drop("reason")
    )


_LOAD = f"""
    WITH RECURSIVE delivered AS (
        SELECT file_id, {sql.parse_integer("f[1]")} AS movement_id, {sql.parse_date("f[2]")} AS value_date,
               {sql.parse_integer("f[3]")} AS product_id, f[4] AS direction, {sql.parse_amount("f[5]")} AS amount,
               f[6] AS currency, f[7] AS counterparty, f[8] AS description, f
        FROM (SELECT file_id, [nullif(field, '') FOR field IN fields] AS f
              FROM ({sql.SPLIT_LINES}) WHERE NOT is_header)),
    invalid AS (
        SELECT file_id FROM delivered LEFT JOIN products USING (product_id)
        WHERE f IS NULL OR len(f) <> 8 OR movement_id IS NULL OR value_date IS NULL OR amount IS NULL
           OR (f[3] IS NOT NULL AND product_name IS NULL)
           OR direction NOT IN ('ingreso', 'egreso') OR currency NOT IN ('PEN', 'USD')
           OR length(rtrim(counterparty, ' ')) > 50 OR length(rtrim(description, ' ')) > 100),
    candidates AS MATERIALIZED (
        SELECT file_id, list(movement_id) AS ids, row_number() OVER (ORDER BY file_id) AS turn
        FROM delivered ANTI JOIN invalid USING (file_id) GROUP BY file_id
        HAVING count(DISTINCT movement_id) = count(*)
           AND NOT bool_or(movement_id IN (SELECT movement_id FROM movements))),
    attempts(turn, file_id, accepted, taken) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::BIGINT[]
        UNION ALL
        SELECT c.turn, c.file_id, NOT list_has_any(taken, ids),
               CASE WHEN list_has_any(taken, ids) THEN taken ELSE taken || ids END
        FROM attempts a JOIN candidates c ON c.turn = a.turn + 1),
    loaded AS (SELECT * FROM delivered WHERE file_id IN (SELECT file_id FROM attempts WHERE accepted))"""

LEDGER_BULK_LOAD_SQL = f"""{_LOAD}
    SELECT file_id,
           CASE WHEN file_id IN (SELECT file_id FROM invalid) THEN 'invalid'
                WHEN n_records = 0 OR total IS NOT NULL THEN 'loaded' ELSE 'duplicate_key' END AS status,
           n_records, coalesce(total, 0) AS amount_loaded
    FROM (SELECT file_id, count(*) - 1 AS n_records FROM movement_lines GROUP BY 1)
    LEFT JOIN (SELECT file_id, sum(amount) AS total FROM loaded GROUP BY 1) USING (file_id)"""


def database_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input files into a copy of the ledger, write the six standard reports and return their control totals.

    :func:`cashtide.jobs.database.run_database_reports` runs the same job from a CSV folder into any database.
    """
    database = _create_ledger_copy(spark, folder)
    database.load_movements(read_table(spark, folder, "movement_lines"))
    return compute_report_totals(database.refresh_reports())


_REPORT_TOTALS = sql.control_totals(
    "report",
    {
        "daily_net_flow": ("net_flow", ledger.DAILY_NET_FLOW_SQL),
        "liquidity_position": ("balance", ledger.LIQUIDITY_POSITION_SQL),
        "product_inflow_ticket": ("inflow_ticket", ledger.PRODUCT_INFLOW_TICKET_SQL),
        "top_counterparties": ("volume", counterparties.TOP_COUNTERPARTIES_SQL),
        "weekly_product_flow": ("net_flow", ledger.WEEKLY_PRODUCT_FLOW_SQL),
        "negative_flow_days": ("net_flow", ledger.NEGATIVE_FLOW_DAYS_SQL),
    },
)

DATABASE_REPORT_RUN_SQL = f"""{_LOAD},
    after_load AS MATERIALIZED (SELECT * FROM movements UNION ALL SELECT {sql.LEDGER_COLUMNS} FROM loaded)
    SELECT * FROM (WITH movements AS (SELECT * FROM after_load) {_REPORT_TOTALS})"""


def ledger_merge_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a copy of the ledger and return each movement ID's outcome and post-merge amount."""
    database = _create_ledger_copy(spark, folder)
    outcomes_df = database.merge_feed(
        read_table(spark, folder, "movement_feed")
    ).select("movement_id", "outcome")
    stored_amounts_df = database.folder.read("movements").selectExpr(
        "movement_id", "amount AS stored_amount"
    )
    return outcomes_df.join(
        find_existing_rows(stored_amounts_df, outcomes_df), "movement_id", "left"
    )


_BREAKS_A_RULE = """
    f.direction NOT IN ('ingreso', 'egreso') OR f.currency NOT IN ('PEN', 'USD')
    OR (f.product_id IS NOT NULL AND product_name IS NULL)
    OR length(rtrim(f.counterparty, ' ')) > 50 OR length(rtrim(f.description, ' ')) > 100"""

LEDGER_MERGE_FEED_SQL = f"""
    WITH postings AS (SELECT DISTINCT {sql.LEDGER_COLUMNS} FROM movement_feed)
    SELECT movement_id, outcome, CASE WHEN outcome <> 'invalid' THEN amount END AS stored_amount
    FROM (SELECT movement_id, coalesce(m.amount, f.amount) AS amount,
                 CASE WHEN f IS NOT DISTINCT FROM m THEN 'already_stored'
                      WHEN m.movement_id IS NOT NULL THEN 'conflict'
                      WHEN {_BREAKS_A_RULE} THEN 'invalid' ELSE 'inserted' END AS outcome
          FROM postings f LEFT JOIN products USING (product_id) LEFT JOIN movements m USING (movement_id))"""


def ledger_apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply feed corrections to a copy of the ledger partitioned by month and return it with each row's status."""
    movements_df, feed_df, products_df = read_tables(
        spark, folder, "movements", "movement_feed", "products"
    )
    monthly_ledger = MonthlyLedger(
        spark, create_scratch_folder(spark, "monthly-ledger")
    )
    monthly_ledger.store(movements_df)
    monthly_ledger.apply_corrections(feed_df, products_df)
    return monthly_ledger.with_status()


LEDGER_APPLY_CORRECTIONS_SQL = f"""
    WITH postings AS (SELECT DISTINCT {sql.LEDGER_COLUMNS} FROM movement_feed),
    judged AS (
        SELECT m AS stored, f AS posted,
               CASE WHEN f.movement_id IS NULL OR f IS NOT DISTINCT FROM m THEN 'unchanged'
                    WHEN {_BREAKS_A_RULE} THEN 'refused' ELSE 'corrected' END AS status
        FROM movements m LEFT JOIN postings f ON f.movement_id = m.movement_id
        LEFT JOIN products p ON p.product_id = f.product_id)
    SELECT {sql.LEDGER_COLUMNS}, {sql.MONTH} AS month, status, previous_amount
    FROM (SELECT unnest(CASE status WHEN 'corrected' THEN posted ELSE stored END), status,
                 CASE status WHEN 'corrected' THEN stored.amount END AS previous_amount FROM judged)"""


def ledger_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the date-sorted ledger and the product catalog to CSV, then read back the exported ledger."""
    output_folder = create_scratch_folder(spark, "export")
    export_ledger(*read_tables(spark, folder, "movements", "products"), output_folder)
    return read_export(spark, output_folder)


LEDGER_CSV_EXPORT_SQL = """
    SELECT movement_id, value_date, product_id, nullif(direction, '') AS direction, amount,
           nullif(currency, '') AS currency, nullif(counterparty, '') AS counterparty,
           nullif(description, '') AS description
    FROM movements"""


def _create_ledger_copy(spark: SparkSession, folder: str) -> LedgerDatabase:
    """Create a scratch database seeded from the source tables. Writes to it do not modify the source tables."""
    database = LedgerDatabase(spark, create_scratch_folder(spark, "database"))
    database.create_tables(
        table_path(folder, "movements"), table_path(folder, "products")
    )
    return database
