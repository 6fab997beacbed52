"""Apply corrected postings to a month-partitioned ledger, keeping a history of the replaced rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from cashtide.functions.calendar import month_key
from cashtide.operators.filters import slice_movements
from cashtide.operators.postings import classify_postings, find_existing_rows
from cashtide.scaling.joins import broadcast_if_small
from cashtide.scaling.parallel import run_concurrently
from cashtide.scaling.scratch import scratch_scope, staged
from cashtide.schemas import MOVEMENT_COLUMNS
from cashtide.sources.publishing import TableFolder, Version


class MonthlyLedger:
    """A month-partitioned ``ledger`` table, with replaced rows in ``history`` and rejected rows in ``quarantine``.

    History and quarantine rows record the number of the ``run`` that added them. Each run is published atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = TableFolder(spark, path)

    def store(self, movements: DataFrame) -> None:
        """Initialize the ledger with a copy of ``movements``, unless it already exists."""
        if not self.folder.latest():
            with self.folder.publish() as draft:
                ledger = _with_month(movements)
                draft.replace_parts("ledger", ledger, "month")
                draft.declare("history", ledger.selectExpr("*", "0 AS run").schema)
                draft.declare(
                    "quarantine",
                    ledger.selectExpr("*", "'' AS fault", "0 AS run").schema,
                )

    def read(
        self, start: datetime.date | None = None, end: datetime.date | None = None
    ) -> DataFrame:
        """Read the movements from ``start`` to ``end`` inclusive, pruning month partitions outside that range."""
        version = self.folder.current()
        start_month = (start or datetime.date.min).isoformat()[:7]
        end_month = (end or datetime.date.max).isoformat()[:7]
        months = (
            {
                month
                for month in version.tables["ledger"].parts
                if start_month <= month <= end_month
            }
            if start or end
            else None
        )
        return slice_movements(version.read("ledger", months), start=start, end=end)

    def apply_corrections(self, feed: DataFrame, products: DataFrame) -> Version:
        """Update existing rows whose values differ in the feed, quarantining corrections that violate a constraint.

        Only the old and new month partitions of corrected rows are rewritten. New ids in the feed are ignored, and
        reapplying the same feed is idempotent.
        """
        with scratch_scope(), self.folder.publish() as draft:
            ledger = draft.read("ledger")
            postings = staged(_with_month(feed).dropDuplicates(["movement_id"]))
            corrections = staged(
                classify_postings(postings, ledger, products).filter(
                    "outcome = 'conflict'"
                )
            )
            accepted = corrections.filter("fault IS NULL").select(*ledger.columns)
            rejected = corrections.filter("fault IS NOT NULL").select(
                *ledger.columns, "fault"
            )
            replaced = staged(find_existing_rows(ledger, accepted))

            months = {
                row.month
                for row in replaced.union(accepted).select("month").distinct().collect()
            }
            corrected_ids = broadcast_if_small(accepted.select("movement_id"))
            rewritten = (
                draft.read("ledger", months)
                .join(corrected_ids, "movement_id", "left_anti")
                .union(accepted)
            )
            appends = {
                "history": replaced,
                "quarantine": rejected.subtract(draft.read("quarantine").drop("run")),
            }
            appends = {
                table: df.withColumn("run", lit(draft.number))
                for table, df in appends.items()
            }
            run_concurrently(
                draft.spark,
                lambda: draft.replace_parts("ledger", rewritten, "month", months),
                lambda: draft.write_all(append=appends),
            )
        return draft

    def with_status(self) -> DataFrame:
        """Return the ledger with each row's latest correction ``status`` and, if corrected, its ``previous_amount``."""
        version = self.folder.current()
        corrected = version.read("history").selectExpr(
            "movement_id", "run", "'corrected' AS status", "amount"
        )
        rejected = version.read("quarantine").selectExpr(
            "movement_id", "run", "'refused'", "NULL"
        )
        events = corrected.union(rejected).groupBy("movement_id")
        latest = events.agg(F.max(struct("run", "status", "amount")).alias("latest"))
        ledger = version.read("ledger")
        return ledger.join(
            broadcast_if_small(latest), "movement_id", "left"
        ).selectExpr(
            *ledger.columns,
            "coalesce(latest.status, 'unchanged') AS status",
            "latest.amount AS previous_amount"
        )


def _with_month(movements: DataFrame) -> DataFrame:
    return movements.select(*MOVEMENT_COLUMNS, month_key("value_date").alias("month"))
