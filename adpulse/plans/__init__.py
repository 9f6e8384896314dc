"""Jobs over the stored tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` and returns its result lazily.  Where plain
SQL can state the result, the module also carries that SQL as a constant,
written for DuckDB over the same tables registered as views; the test-suite
compares the two.
"""
