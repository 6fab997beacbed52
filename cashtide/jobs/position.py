"""A daily liquidity table that is updated incrementally from new postings, without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashtide.operators.flows import DAILY_KEYS, aggregate_flows
from cashtide.operators.liquidity import with_balance
from cashtide.operators.postings import (
    FLOW_COLUMNS,
    deduplicate_postings,
    find_new_rows,
)
from cashtide.scaling.scratch import scratch_scope, staged
from cashtide.sources.publishing import TableFolder


class DailyPosition:
    """The ``position`` table, published atomically with ``applied_ids``, which tracks the postings already applied."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = TableFolder(spark, path)

    def rebuild(self, movements: DataFrame) -> None:
        """Recompute the position from the full ledger, discarding all previously applied postings."""
        position = with_balance(aggregate_flows(movements, DAILY_KEYS, ["net_flow"]))
        with self.folder.publish(fresh=True) as draft:
            draft.replace(
                "position", position.withColumn("row_change", lit("inserted"))
            )
            draft.declare("applied_ids", movements.select("movement_id").schema)

    def apply(self, feed: DataFrame, movements: DataFrame) -> DataFrame:
        """Apply postings that are neither already applied nor in ``movements``, the ledger used for the last rebuild.

        Returns the updated table, in which ``row_change`` is ``inserted``, ``updated`` or ``unchanged``. A
        backdated posting updates every later balance in its currency.
        """
        with scratch_scope(), self.folder.publish() as draft:
            postings = staged(deduplicate_postings(feed, ["value_date", *FLOW_COLUMNS]))
            processed_ids = movements.select("movement_id").union(
                draft.read("applied_ids")
            )
            new_postings = staged(find_new_rows(postings, processed_ids))
            position = _apply_position_changes(
                draft.read("position"),
                aggregate_flows(new_postings, DAILY_KEYS, ["net_flow"]),
            )
            draft.write_all(
                replace={"position": position},
                append={"applied_ids": new_postings.select("movement_id")},
            )
        return draft.read("position")


def _apply_position_changes(position: DataFrame, changes: DataFrame) -> DataFrame:
    existing = position.selectExpr(
        *DAILY_KEYS, "net_flow", "net_flow AS old_net_flow", "balance AS old_balance"
    )
    combined = existing.unionByName(changes, allowMissingColumns=True)
    return with_balance(
        aggregate_flows(
            combined, DAILY_KEYS, ["net_flow", "old_net_flow", "old_balance"]
        )
    ).selectExpr(
        *DAILY_KEYS,
        "net_flow",
        "balance",
        """CASE WHEN old_balance IS NULL THEN 'inserted'
                WHEN net_flow != old_net_flow OR balance != old_balance THEN 'updated'
                ELSE 'unchanged' END AS row_change""",
    )
