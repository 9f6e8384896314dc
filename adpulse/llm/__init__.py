"""Preparing text corpora for training language models.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column (or
the columns its docstring names), ignores all other columns, and returns a
DataFrame.  Work is partitioned by Spark throughout; only settings, model
parameters and per-source totals reach the driver.
"""
