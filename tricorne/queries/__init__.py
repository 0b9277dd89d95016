"""Built-in queries over a directory containing the tables defined in ``tricorne.sources.tables``.

Each query is a function of ``(spark, data_dir)`` that runs an operator, model or streaming job on those tables with
default settings. Output goes to the scratch directory; call the underlying function to choose another path. Where a
query can be expressed in plain SQL, the matching ``*_sql`` module has a DuckDB reference, and tests compare the two.
"""
