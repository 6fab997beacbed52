"""SQL fragments shared by the queries' DuckDB statements."""

NET = "CASE WHEN direction = 'ingreso' THEN amount ELSE -amount END"
INFLOW = "sum(CASE WHEN direction = 'ingreso' THEN amount ELSE 0 END)"
OUTFLOW = "sum(CASE WHEN direction = 'egreso' THEN amount ELSE 0 END)"
OTHER = "sum(CASE WHEN direction IN ('ingreso', 'egreso') THEN 0 ELSE amount END)"
FLOWS = f"coalesce({INFLOW}, 0) AS inflow, coalesce({OUTFLOW}, 0) AS outflow, coalesce(sum({NET}), 0) AS net_flow"
MONTH = "strftime(value_date, '%Y-%m')"
WEEK = "date_trunc('week', value_date)::DATE"
CURRENCIES = "(VALUES ('PEN'), ('USD')) listed(currency)"
LEDGER_COLUMNS = "movement_id, value_date, product_id, direction, amount, currency, counterparty, description"
INCOMPLETE = (
    "(value_date IS NULL OR amount IS NULL OR direction IS NULL OR currency IS NULL)"
)

_SPACE = r"[\t-\r ]*"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'


def _extract_and_cast(expr: str, pattern: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{_SPACE}({pattern}){_SPACE}$', 1) AS {sql_type})"


def parse_integer(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 64-bit integer, or returns null if invalid."""
    return _extract_and_cast(expr, "[+-]?[0-9]+", "BIGINT")


def parse_whole_number(expr: str) -> str:
    """Build SQL that parses a whole number in any numeric notation as a 64-bit integer, or returns null if invalid."""
    decimal_expr = _extract_and_cast(expr, _NUMBER, "DECIMAL(38, 18)")
    return f"CASE WHEN {decimal_expr} = floor({decimal_expr}) THEN TRY_CAST({decimal_expr} AS BIGINT) END"


def parse_amount(expr: str) -> str:
    """Build SQL that parses ``expr`` as an amount rounded to cents, or returns null if invalid."""
    return f"TRY_CAST({_extract_and_cast(expr, _NUMBER, 'DECIMAL(38, 2)')} AS DECIMAL(15, 2))"


def parse_date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict yyyy-MM-dd date, or returns null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END"


def strip_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_UNICODE_SPACE}|{_UNICODE_SPACE}$', '', 'g')"


def mean(total: str, *, half_even: bool = False) -> str:
    """Build SQL for ``total / count(*)`` rounded to cents, using integers to avoid DuckDB's float division."""
    numerator = f"(2 * abs({total} * 100)::HUGEINT + count(*))"
    cents = f"({numerator} // (2 * count(*)))"
    if half_even:
        cents = (
            f"({cents} - ({numerator} % (2 * count(*)) = 0 AND {cents} % 2 = 1)::INT)"
        )
    return f"((sign({total}) * {cents})::DECIMAL(18, 0) * 0.01)::DECIMAL(15, 2)"


IS_FIRST_OCCURRENCE = f"ingest_order = min(ingest_order) OVER (PARTITION BY {parse_whole_number('movement_id')})"


def clean_ledger(source: str = "raw_movements", order_by: str = "ingest_order") -> str:
    """Build SQL that keeps the first row per ID in ``source``, casts and normalises it, and drops incomplete rows."""
    return f"""
        SELECT * FROM (
            SELECT {parse_whole_number("r.movement_id")} AS movement_id, {parse_date("r.value_date")} AS value_date,
                   {parse_whole_number("r.product_id")} AS product_id, {strip_whitespace("lower(r.direction)")} AS direction,
                   {parse_amount("r.amount")} AS amount, {strip_whitespace("upper(r.currency)")} AS currency,
                   counterparty, description
            FROM {source} r
            QUALIFY row_number() OVER (PARTITION BY {parse_whole_number("r.movement_id")} ORDER BY {order_by}) = 1)
        WHERE NOT {INCOMPLETE}"""


CLEAN_PRODUCTS = f"""
    SELECT {parse_whole_number("r.product_id")} AS product_id, first(product_name ORDER BY ingest_order) AS product_name
    FROM raw_products r WHERE {parse_whole_number("r.product_id")} IS NOT NULL GROUP BY 1"""


def enriched_clean_ledger(
    source: str = "raw_movements", order_by: str = "ingest_order"
) -> str:
    """Build SQL that left-joins :func:`clean_ledger` to the product names from the raw catalogue."""
    return f"SELECT * FROM ({clean_ledger(source, order_by)}) LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)"


SPLIT_LINES = f"""
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] END AS fields
    FROM movement_lines"""


def control_totals(label_column: str, tables: dict[str, tuple[str, str]]) -> str:
    """Build SQL for each table's row count and control total. ``tables`` maps names to (control column, query)."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label_column}, count(*) AS n_rows, coalesce(sum({column}), 0) AS control_total FROM ({query})"
        for name, (column, query) in tables.items()
    )
