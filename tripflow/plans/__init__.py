"""End-to-end jobs composed from the operators, sources and streaming parts.

Each job is a function over DataFrames or endpoints. Functions named ``*_job``
take ``(spark, tables_dir)``, read the tables they need from ``tables_dir``
(``<tables_dir>/<name>.parquet``), write their outputs under the session's
working folder and return the result as a DataFrame.
"""
