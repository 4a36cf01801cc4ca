"""Named queries. Each takes a SparkSession and a dataset folder, and returns a DataFrame.

A query that wraps a job runs it against a scratch warehouse in the shared folder, seeded from
the dataset's stores, and returns the job's output. The dataset is never modified.

The `_sql` modules are independent DuckDB SQL reference implementations used by the tests.
"""
