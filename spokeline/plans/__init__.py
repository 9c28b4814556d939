"""Named queries. Each takes a SparkSession and a landing zone directory and returns a DataFrame.

Queries that run a job use a new, empty scratch store in the cluster's shared directory and return the job's
output. To populate a persistent store, call :mod:`spokeline.jobs` or use the CLI.
"""
