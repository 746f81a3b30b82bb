"""Entry points for all jobs. Each takes ``(spark, folder)`` and returns its result as a DataFrame.

``folder`` contains Parquet extracts; checks, reports and models also accept the root of a loaded warehouse. Jobs
write to the warehouse opened by :mod:`stratamart.queries.context`. The ``sql`` folder contains reference queries in
DuckDB SQL, which the tests compare with the job results.
"""
