"""Job entry points: each takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame.

Jobs that write build their tables in a fresh catalog database under the session's
checkpoint folder, seeded with the stored tables they start from, and return the
written table read back.
"""
