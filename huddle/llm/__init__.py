"""Text-corpus preparation on Spark: language, copies, benchmark leaks, tokens, archives.

Each module holds one operator working on any DataFrame with an id and a text column.
``queries`` has one runnable job per operator over a folder of Parquet tables.
"""
