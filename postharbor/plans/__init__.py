"""Named queries that run the library's jobs and reports against the tables of a captured dataset.

Each query takes a SparkSession and the directory containing the tables. Streaming queries run the
actual job on a replay of the dataset in a new scratch directory, then read back its output. Where
a result can be expressed in SQL, an equivalent DuckDB statement is stored next to the query, and
the tests compare the two.
"""
