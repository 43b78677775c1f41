"""Named jobs: each reads a folder of tables and returns its result DataFrame.

Every job has the signature ``job(spark, folder, **parameters)``. Jobs whose
result SQL can state exactly carry that SQL as a module constant beside the
job (DuckDB dialect, over views named like the tables); the tests compare the
two.
"""
