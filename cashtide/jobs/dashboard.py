"""Publish the datasets for the treasury dashboard."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from cashtide.operators.alerts import critical_days
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.filters import slice_movements
from cashtide.operators.flows import currency_totals, monthly_net_by_currency
from cashtide.operators.liquidity import liquidity_series
from cashtide.operators.products import daily_product_flow, product_distribution
from cashtide.operators.selections import (
    filtered_cards,
    match_selections,
    create_selection,
)
from cashtide.operators.sketches import counterparty_sketches
from cashtide.scaling.scratch import scratch_scope, staged
from cashtide.scaling.sizes import coalesce_by_size
from cashtide.sources.metastore import register_tables
from cashtide.sources.publishing import TableFolder, Version

# Datasets published for each selection, mapped to the expression summed for their control total.
DATASETS = {
    "currency_totals": "net_flow",
    "monthly_net_by_currency": "pen_net_flow + usd_net_flow",
    "liquidity_series": "balance",
    "product_distribution": "volume",
    "critical_days": "net_flow",
    "detail": "amount",
}


def refresh_dashboard(
    movements: DataFrame,
    products: DataFrame,
    output: str,
    register_as: str | None = None,
) -> Version:
    """Atomically replace the filterable ``flows`` table and the dataset for each visual.

    The ledger is scanned once: the visuals are computed from the stored ``flows``. With ``register_as``, the tables
    are registered under stable names in that SQL database.
    """
    with TableFolder(movements.sparkSession, output).publish() as draft:
        draft.replace("flows", daily_product_flow(movements, products))
        flows = _with_volume(coalesce_by_size(draft.read("flows")))
        draft.write_all(
            {
                "currency_totals": currency_totals(flows),
                "monthly_net_by_currency": monthly_net_by_currency(flows),
                "liquidity_series": liquidity_series(flows),
                "product_distribution": product_distribution(flows),
                "critical_days": critical_days(flows),
            }
        )
    if register_as:
        register_tables(draft, register_as)
    return draft


def publish_selections(
    movements: DataFrame,
    products: DataFrame,
    output: str,
    selections: DataFrame,
    register_as: str | None = None,
) -> Version:
    """Replace each visual's dataset and the row-level ``detail`` for every selection, keyed by ``filter_id``.

    Each selection is treated as a standalone ledger, so its balances start at zero. With ``register_as``, the
    datasets are registered under stable names in that SQL database.
    """
    group_keys = ["filter_id"]
    with scratch_scope(), TableFolder(movements.sparkSession, output).publish(
        fresh=True
    ) as draft:
        daily_flows = _with_volume(staged(daily_product_flow(movements, products)))
        flows = match_selections(daily_flows, selections)
        enriched = enrich_with_product(movements, products)
        draft.write_all(
            {
                "currency_totals": filtered_cards(daily_flows, selections).drop(
                    "n_movements"
                ),
                "monthly_net_by_currency": monthly_net_by_currency(
                    flows, by=group_keys
                ),
                "liquidity_series": liquidity_series(flows, by=group_keys),
                "product_distribution": product_distribution(flows, by=group_keys),
                "critical_days": critical_days(flows, by=group_keys),
                "detail": match_selections(enriched, selections).select(
                    *group_keys, *enriched.columns
                ),
            }
        )
    if register_as:
        register_tables(draft, register_as)
    return draft


def publish_single_selection(
    movements: DataFrame,
    products: DataFrame,
    output: str,
    currencies: Sequence[str] | None = None,
    product_names: Sequence[str] | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    register_as: str | None = None,
) -> Version:
    """Run :func:`publish_selections` for one set of optional filters, pushing down the currency and date filters."""
    selection = create_selection(
        movements.sparkSession, currencies, product_names, start, end
    )
    filtered = slice_movements(movements, currencies, start=start, end=end)
    return publish_selections(filtered, products, output, selection, register_as)


def compute_selection_totals(selections: DataFrame, database: str) -> DataFrame:
    """Return the row count and control total per selection and dataset, from the tables registered in ``database``."""
    datasets = explode(lit(list(DATASETS))).alias("dataset")
    df = selections.select(
        "filter_id", datasets, lit(0).alias("n"), lit(0).alias("value")
    )
    for name, control_expr in DATASETS.items():
        published = selections.sparkSession.table(f"{database}.{name}")
        df = df.union(
            published.selectExpr(
                "filter_id", f"'{name}'", "1", f"CAST({control_expr} AS DECIMAL(38, 2))"
            )
        )
    return df.groupBy("filter_id", "dataset").agg(
        F.sum("n").alias("n_rows"), F.sum("value").alias("control_total")
    )


def publish_counterparty_sketches(
    movements: DataFrame, products: DataFrame, output: str
) -> Version:
    """Replace ``counterparty_sketches``, which provides distinct counts for any selection without a ledger scan."""
    with TableFolder(movements.sparkSession, output).publish() as draft:
        draft.replace(
            "counterparty_sketches", counterparty_sketches(movements, products)
        )
    return draft


def _with_volume(flows: DataFrame) -> DataFrame:
    """Add gross ``volume``. Net flow subtracts all non-inflow amounts, so their total is ``inflow - net_flow``."""
    return flows.withColumn("volume", expr("inflow + (inflow - net_flow)"))
