"""Named queries. Each takes a SparkSession and the folder containing the input tables, and returns a DataFrame.

Queries that publish tables write them to a scratch folder and read the result back. To persist the tables, call
the corresponding job in :mod:`cashtide.jobs` or :mod:`cashtide.streaming` with an output folder. Queries that can
be expressed in SQL have a DuckDB reference query in ``<NAME>_SQL``, and the tests compare the two results.
"""
