"""End-to-end jobs: read a folder of tables, run operators, write and return the results.

Every job has the signature ``job(spark, data_dir, ...)``.  ``sql/`` holds reference SQL
(DuckDB dialect, over views named after the tables) stating what many jobs return; the
tests compare the jobs with it.
"""
