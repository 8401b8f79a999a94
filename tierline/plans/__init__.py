"""The batch jobs, one package per business domain.

In each package, ``queries`` exposes the domain's results as functions of ``(spark, data_dir)``.
They read the domain's Parquet datasets from ``data_dir`` and write any tables to a scratch
lake. The other modules implement the logic for any DataFrame and any lake. ``sql`` defines the
same results in DuckDB SQL, as an independent reference implementation for the tests.
"""
