"""Named jobs: each reads the landed tables under a base folder and returns a DataFrame.

Every job function takes ``(spark, base_dir)``.  Reference SQL beside a job states
what it returns, for testing against an independent engine over the same tables.
"""
