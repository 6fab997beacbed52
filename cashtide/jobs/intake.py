"""Ingest CSV files into raw string tables, quarantining lines that cannot be parsed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cashtide.conventions import MOVEMENT_HEADERS
from cashtide.operators.cleaning import is_incomplete
from cashtide.scaling.scratch import scratch_scope, stage_with_totals
from cashtide.sources.csv_records import (
    QUARANTINE_KINDS,
    parse_by_header,
    select_valid_records,
    set_aside_lines,
)
from cashtide.sources.publishing import TableFolder, Version

_COUNT_EXPRS = {
    "n_records": "count_if(kind = 'record')",
    "n_set_aside": f"count_if(kind IN {QUARANTINE_KINDS})",
    "n_empty": "count_if(kind = 'empty')",
    "n_joined": "coalesce(sum(n_joined), 0)",
}


@dataclass(frozen=True)
class IngestResult:
    """The materialized ``parsed`` lines and their counts. The four counts cover every non-header line."""

    parsed: DataFrame
    n_records: int
    n_set_aside: int
    n_empty: int
    n_joined: int

    def ledger_tables(self) -> dict[str, DataFrame]:
        """Return the ``raw_records``, ``set_aside_lines`` (quarantine) and ``files`` (per-file counts) tables."""
        counts = [F.expr(expr).alias(name) for name, expr in _COUNT_EXPRS.items()]
        incomplete_count = count_if((col("kind") == "record") & is_incomplete()).alias(
            "n_incomplete"
        )
        file_counts = self.parsed.groupBy("file_id").agg(*counts, incomplete_count)
        return {
            "raw_records": select_valid_records(self.parsed),
            "set_aside_lines": set_aside_lines(self.parsed),
            "files": file_counts,
        }


def ingest_lines(
    lines: DataFrame, headers: Mapping[str, str] = MOVEMENT_HEADERS
) -> IngestResult:
    """Parse the lines by header name, stage the result and count the lines of each kind."""
    counts = {name: F.expr(expr) for name, expr in _COUNT_EXPRS.items()}
    parsed, totals = stage_with_totals(parse_by_header(lines, headers), **counts)
    return IngestResult(parsed, **totals)


def publish_raw_records(lines: DataFrame, output: str) -> Version:
    """Ingest ``lines`` and overwrite the tables from :meth:`IngestResult.ledger_tables` in ``output``."""
    with scratch_scope(), TableFolder(lines.sparkSession, output).publish() as draft:
        draft.write_all(ingest_lines(lines).ledger_tables())
    return draft
