"""Ready-to-run plans: each takes a SparkSession and a dataset directory and returns a DataFrame.

Plans never modify the dataset. A plan that writes uses a new directory under the session's
checkpoint directory and works on a copy of the stored star schema or on an empty warehouse, so it
is a dry run of the job it calls.

Most plans have a matching ``NAME_SQL`` constant, an independent reference query in DuckDB SQL over
the dataset's tables. The tests compare each plan's output with its reference query's result.
"""
