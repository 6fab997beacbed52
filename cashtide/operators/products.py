"""Reports by product name. Product ids that share a name are grouped together."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    grouping,
    min_by,
    negate,
    struct,
)

from cashtide.functions.calendar import week_start
from cashtide.functions.money import mean_amount
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.flows import (
    DAILY_KEYS,
    FLOW_MEASURES,
    by_month,
    aggregate_flows,
    format_months,
)
from cashtide.operators.liquidity import fill_missing_months, with_balance

SERIES_KEYS = ("product_name", "currency")


def product_totals(
    flows: DataFrame,
    products: DataFrame | None,
    keys: Sequence[Column | str],
    measures: Sequence[str],
    *,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Aggregate by ``keys`` and ``product_name``. If ``products`` is None, ``flows`` must already have that column.

    Movements are pre-aggregated by product id, so the catalogue is joined to totals rather than the full ledger.
    Rows without a product name are dropped, or kept as a null group if ``keep_unnamed`` is set.
    """
    if products is not None:
        totals_by_id = aggregate_flows(flows, [*keys, "product_id"], measures)
        flows = enrich_with_product(totals_by_id, products)
        keys = totals_by_id.columns[: len(keys)]
    filtered = flows if keep_unnamed else flows.filter("product_name IS NOT NULL")
    return aggregate_flows(filtered, [*keys, "product_name"], measures)


def product_summary(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return count, inflow, outflow and the mean of all amounts (rounded half to even) per product and currency."""
    output_measures = ["n_movements", "inflow", "outflow"]
    totals = product_totals(
        movements, products, ["currency"], [*output_measures, "volume", "n_rows"]
    )
    avg_amount = mean_amount("volume", "n_rows", "half_even").alias("avg_amount")
    return _sort_by_inflow_desc(
        totals.select(*SERIES_KEYS, *output_measures, avg_amount)
    )


def product_inflow_ticket(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return count, inflow, outflow and inflow ticket size per product and currency.

    The ticket size is inflow divided by the count of all movements, including outflows; it is not the mean inflow.
    """
    totals = product_totals(
        movements, products, ["currency"], ["n_rows", "inflow", "outflow"]
    )
    totals = totals.selectExpr(
        *SERIES_KEYS, "n_rows AS n_movements", "inflow", "outflow"
    )
    return _sort_by_inflow_desc(
        totals.withColumn("inflow_ticket", mean_amount("inflow", "n_movements"))
    )


def product_distribution(
    flows: DataFrame, products: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return inflow, outflow and gross volume per ``by`` and product, summed across currencies without conversion."""
    totals = product_totals(flows, products, by, ["inflow", "outflow", "volume"])
    return totals.orderBy(*by, desc("inflow"), "product_name")


def weekly_totals(movements: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Return net flow per week, product and currency, unsorted. ``week_start`` is the Monday of each week."""
    keys = [week_start("value_date").alias("week_start"), "currency"]
    return product_totals(movements, products, keys, ["net_flow"]).select(
        "week_start", *SERIES_KEYS, "net_flow"
    )


def weekly_product_flow(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return :func:`weekly_totals` sorted by week, product and currency."""
    return weekly_totals(movements, products).orderBy(
        "week_start", "product_name", asc_nulls_last("currency")
    )


def weekly_liquidity_extremes(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return the weeks with the highest and lowest net flow per product and currency; ties go to the earlier week."""
    return (
        weekly_totals(movements, products)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_weeks"),
            min_by("week_start", struct(negate("net_flow"), "week_start")).alias(
                "best_week"
            ),
            F.max("net_flow").alias("best_net_flow"),
            min_by("week_start", struct("net_flow", "week_start")).alias("worst_week"),
            F.min("net_flow").alias("worst_net_flow"),
        )
    )


def product_month_end_position(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return month-end balances by product, including inactive and unnamed products so that totals reconcile."""
    monthly = product_totals(
        movements, products, ["currency", by_month()], ["net_flow"], keep_unnamed=True
    )
    return format_months(
        with_balance(
            fill_missing_months(monthly, SERIES_KEYS, ["net_flow"]),
            SERIES_KEYS,
            "month",
        )
    )


def daily_product_flow(
    movements: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Return flows and row count per date, currency and product, the grain used by dashboard filters."""
    totals = product_totals(
        movements, products, DAILY_KEYS, [*FLOW_MEASURES, "n_rows"], keep_unnamed=True
    )
    return totals.withColumnRenamed("n_rows", "n_movements")


def flow_cube(movements: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Cube flows and row count by month, currency and product; grouping flags distinguish subtotals from nulls."""
    grouping_flags = {
        "month": "all_months",
        "currency": "all_currencies",
        "product_name": "all_products",
    }
    totals = product_totals(
        movements,
        products,
        [by_month(), "currency"],
        [*FLOW_MEASURES, "n_rows"],
        keep_unnamed=True,
    )
    return (
        format_months(totals)
        .cube(*grouping_flags)
        .agg(
            *[
                (grouping(dimension) == 1).alias(flag)
                for dimension, flag in grouping_flags.items()
            ],
            *[F.sum(name).alias(name) for name in FLOW_MEASURES],
            F.sum("n_rows").alias("n_movements"),
        )
    )


def _sort_by_inflow_desc(totals: DataFrame) -> DataFrame:
    return totals.orderBy(desc("inflow"), "product_name", asc_nulls_last("currency"))
