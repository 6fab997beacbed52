"""Control totals for reconciling and signing off a published set of tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from cashtide.sources.publishing import Version


def control_totals(
    version: Version, control_columns: Mapping[str, str], label_col: str
) -> DataFrame:
    """Read each table back and return its name (``label_col``), row count (``n_rows``) and control column sum."""
    table_names = explode(lit(list(control_columns))).alias(label_col)
    zero_totals = version.spark.range(1, numPartitions=1).select(
        table_names, lit(0).alias("n"), lit(0).alias("value")
    )
    table_dfs = [
        version.read(table).selectExpr(
            f"'{table}'", "1", f"CAST({column} AS DECIMAL(38, 2))"
        )
        for table, column in control_columns.items()
    ]
    grouped = reduce(DataFrame.union, table_dfs, zero_totals).groupBy(label_col)
    return grouped.agg(
        F.sum("n").alias("n_rows"), F.sum("value").alias("control_total")
    )
