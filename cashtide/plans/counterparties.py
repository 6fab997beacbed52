"""Counterparty rankings, positions and aliases over the stored ledger."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.operators import aliases, counterparties
from cashtide.plans import sql
from cashtide.sources.tables import read_table


def counterparty_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movement count, gross volume and mean amount per counterparty."""
    return counterparties.counterparty_volume(read_table(spark, folder, "movements"))


COUNTERPARTY_VOLUME_SQL = f"""
    SELECT counterparty, count(*) AS n_movements, sum(amount) AS volume, {sql.mean("sum(amount)")} AS avg_amount
    FROM movements GROUP BY 1"""


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five counterparties by gross volume."""
    return counterparties.top_counterparties(read_table(spark, folder, "movements"))


TOP_COUNTERPARTIES_SQL = (
    f"{COUNTERPARTY_VOLUME_SQL} ORDER BY volume DESC, counterparty LIMIT 5"
)


def counterparty_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten non-null counterparties by gross volume, as ranked in the daily report."""
    return counterparties.counterparty_report(read_table(spark, folder, "movements"))


COUNTERPARTY_REPORT_SQL = f"""
    SELECT counterparty, count(movement_id) AS n_movements, sum(amount) AS volume,
           {sql.mean("sum(amount)", half_even=True)} AS avg_amount
    FROM movements WHERE counterparty IS NOT NULL GROUP BY 1 ORDER BY volume DESC, 1 LIMIT 10"""


def counterparty_volume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all counterparties by volume, with a running total to show how concentrated the volume is."""
    return counterparties.counterparty_volume_ranking(
        read_table(spark, folder, "movements")
    )


COUNTERPARTY_VOLUME_RANKING_SQL = f"""
    SELECT *, row_number() OVER ranks AS volume_rank, sum(volume) OVER ranks AS cumulative_volume
    FROM ({COUNTERPARTY_VOLUME_SQL}) WINDOW ranks AS (ORDER BY volume DESC, counterparty)"""


def monthly_top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten counterparties by volume per month and currency, with their previous month's rank."""
    return counterparties.monthly_top_counterparties(
        read_table(spark, folder, "movements")
    )


MONTHLY_TOP_COUNTERPARTIES_SQL = """
    WITH ranks AS (
        SELECT *, row_number() OVER (PARTITION BY first_day, currency ORDER BY volume DESC, counterparty) AS volume_rank
        FROM (SELECT date_trunc('month', value_date) AS first_day, currency, counterparty, sum(amount) AS volume
              FROM movements WHERE counterparty IS NOT NULL AND currency IS NOT NULL GROUP BY ALL))
    SELECT strftime(r.first_day, '%Y-%m') AS month, r.currency, r.volume_rank, r.counterparty, r.volume,
           p.volume_rank AS previous_rank
    FROM ranks r LEFT JOIN ranks p
         ON p.first_day = r.first_day - INTERVAL 1 MONTH AND p.currency = r.currency AND p.counterparty = r.counterparty
    WHERE r.volume_rank <= 10"""


def counterparty_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the counterparty concentration of inflows per month and currency."""
    return counterparties.counterparty_concentration(
        read_table(spark, folder, "movements")
    )


COUNTERPARTY_CONCENTRATION_SQL = f"""
    WITH kept AS (
        SELECT {sql.MONTH} AS month, currency, counterparty, sum(amount) AS paid
        FROM movements WHERE direction = 'ingreso' AND counterparty IS NOT NULL AND currency IS NOT NULL
        GROUP BY ALL HAVING paid > 0),
    shares AS (
        SELECT *, paid::DOUBLE / (sum(paid) OVER market)::DOUBLE AS share,
               row_number() OVER (market ORDER BY paid DESC) AS place
        FROM kept WINDOW market AS (PARTITION BY month, currency))
    SELECT month, currency, count(*) AS n_counterparties, sum(paid) AS inflow,
           sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS concentration_index
    FROM shares GROUP BY ALL"""


def counterparty_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running net position per counterparty, currency and day."""
    return counterparties.counterparty_position(read_table(spark, folder, "movements"))


COUNTERPARTY_POSITION_SQL = f"""
    SELECT *, sum(net_flow) OVER so_far AS balance,
           (value_date - lag(value_date) OVER so_far)::INT AS days_since_previous
    FROM (SELECT counterparty, currency, value_date, sum({sql.NET}) AS net_flow
          FROM movements WHERE counterparty IS NOT NULL GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY counterparty, currency ORDER BY value_date)"""


def counterparty_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group each counterparty's aliases so that spelling variants and typos do not split its volume."""
    return aliases.counterparty_alias_groups(read_table(spark, folder, "movements"))
