"""Analyses exposed as functions of ``(spark, data_dir)``, where ``data_dir`` follows the ``Dataset`` layout.

Queries that publish tables also take an ``output`` directory, which defaults to a new one on shared
scratch storage. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds
a simple DuckDB reference implementation that is not designed to scale. The tests compare the two.
"""
