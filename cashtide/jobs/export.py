"""Export the ledger and the catalogue as CSV files that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession

from cashtide.conventions import MOVEMENT_HEADERS, PRODUCT_HEADERS
from cashtide.schemas import TABLES
from cashtide.sources.csv_files import read_typed_csv, write_csv
from cashtide.sources.publishing import TableFolder


def export_ledger(movements: DataFrame, products: DataFrame, output: str) -> str:
    """Export ``movements`` (sorted by date) and ``products``, replacing any previous export, and return the path."""
    with TableFolder(movements.sparkSession, output).publish() as draft:
        # Including the id in the sort key lets a high-volume date span several files.
        write_csv(
            movements,
            f"{draft.path}/movements",
            ["value_date", "movement_id"],
            MOVEMENT_HEADERS,
        )
        write_csv(products, f"{draft.path}/products", headers=PRODUCT_HEADERS)
    return draft.path


def read_export(
    spark: SparkSession, output: str, table: str = "movements"
) -> DataFrame:
    """Read a table from the current export with its declared schema. Empty strings are read as null."""
    return read_typed_csv(
        spark, f"{TableFolder(spark, output).current().path}/{table}", TABLES[table]
    )
