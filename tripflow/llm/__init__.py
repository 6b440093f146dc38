"""Text operators for preparing training corpora.

Each module holds one operator over a table of documents (or pages), usable on any
DataFrame, and a ``*_job(spark, tables_dir)`` function that applies it to the
``documents`` or ``pages`` table of a folder. Nothing outside this package needs it.
"""
