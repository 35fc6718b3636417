"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Where a query can be expressed in plain SQL, a DuckDB reference statement is defined next to the
function as ``<FUNCTION_NAME>_SQL``. It shares no logic with the Spark implementation, and the
tests compare their results.

Queries that write tables use scratch space. To keep that output, call the corresponding job in
``larder.plans`` or ``larder.streaming`` with your own output directory.
"""
