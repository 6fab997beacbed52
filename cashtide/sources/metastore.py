"""Register published tables in a metastore database so they can be queried with SQL."""

import logging
import re

from pyspark.sql import SparkSession

from cashtide.sources.filesystem import FileSystem
from cashtide.sources.publishing import Version

log = logging.getLogger(__name__)


def register_tables(version: Version, database: str) -> None:
    """Create an external table for each table in ``version`` if needed, and set its location to that version.

    Multi-directory tables get an extra ``part`` column, with one partition per directory. No data is copied, moved
    or deleted. Registration is not atomic across tables, so rerun it if it is interrupted.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = version.spark
    if not spark.catalog.databaseExists(database):
        # Dropping a database deletes its directory, so use a location that holds no data.
        spark.sql(
            f"CREATE DATABASE {database} {_location_clause(spark, f'{version.root}/_sql')}"
        )
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            log.warning(
                "this session has no metastore, so the database %s will end with it",
                database,
            )

    qualified_names = {table: f"{database}.{table}" for table in version.tables}
    for table, metadata in version.tables.items():
        name = qualified_names[table]
        paths = version.paths(table)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in version.schema(table)
        )
        if metadata.view:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {metadata.view.format(**qualified_names)}"
            )
        elif metadata.versions and not metadata.grows:
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {_location_clause(spark, paths[0])}"
            )
            spark.sql(f"ALTER TABLE {name} SET {_location_clause(spark, paths[0])}")
        else:
            table_dir = f"{version.root}/_sql/{table}"
            FileSystem(spark, table_dir).make_folder(table_dir)
            spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {name} ({columns}, part {"int" if metadata.grows else "string"}) USING parquet
                PARTITIONED BY (part) {_location_clause(spark, table_dir)}""")
            parts = map(str, range(len(paths))) if metadata.grows else metadata.parts
            _set_partition_locations(
                spark, name, dict(zip(parts, paths)), table_dir, metadata.grows
            )


def _set_partition_locations(
    spark: SparkSession,
    name: str,
    paths: dict[str, str],
    empty_dir: str,
    append_only: bool,
) -> None:
    """Add or update partition locations, pointing obsolete partitions at ``empty_dir``."""
    existing_parts = {
        row.partition.removeprefix("part=")
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    paths = paths | dict.fromkeys(existing_parts - paths.keys(), empty_dir)
    # An append either adds a directory or replaces the last one; earlier directories never change.
    n_unchanged = max(len(existing_parts) - 1, 0) if append_only else 0
    for part, path in list(paths.items())[n_unchanged:]:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (part = '{part}') {_location_clause(spark, path)}"
        )
        spark.sql(
            f"ALTER TABLE {name} PARTITION (part = '{part}') SET {_location_clause(spark, path)}"
        )


def _location_clause(spark: SparkSession, path: str) -> str:
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        raise ValueError(f"a SQL table is made of folders, but {path} is a single file")
    return "LOCATION '{}'".format(re.sub(r"(['\\])", r"\\\1", fs.absolute(path)))
