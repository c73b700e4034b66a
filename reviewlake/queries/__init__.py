"""Predefined queries over a data folder, each a function of `(spark, data_dir)`.

The queries run the library's jobs on the folder's tables. A query that writes uses a new scratch
warehouse and reads its result back from there; the data folder itself is never modified.
"""
