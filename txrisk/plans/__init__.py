"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

The queries apply the operators and jobs to the tables listed in ``inputs.TABLE_SCHEMAS``. Input data is
never modified: queries that write use a new directory under ``spark.checkpoint.dir`` and return the output
read back from it. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests
use as an independent reference implementation.
"""
