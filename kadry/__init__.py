"""kadry: staff-and-departments data work on Spark.

The package turns raw word lists and SQL dump lines into name dictionaries,
generates reproducible synthetic staff, appoints department chiefs, checks
keys and constraints over whole tables, merges a staff change feed (in batch
and as a stream) and produces the company reports: surname, initials, age in
full years, department and chief.

Layout:

* ``functions`` - Column expressions (text normalisation, dates, hash draws).
* ``sources``   - readers and writers: company tables, word lists, SQL dumps,
  snapshots and JDBC.
* ``operators`` - reusable table operators: dense ids, unique keys, change
  feed merging, sampling, fuzzy matching, small learned models.
* ``plans``     - the jobs, each a function ``(spark, data_dir, ...)`` that
  reads the company tables from ``data_dir`` and returns a DataFrame.
* ``streaming`` - Structured Streaming versions of the change-feed jobs.
"""

DEFAULT_AS_OF = "2019-02-28"
DEFAULT_SEED = 42
