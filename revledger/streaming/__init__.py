"""Structured Streaming jobs that keep stored tables up to date as change files arrive.

Corrections can arrive a year or more late, so no job sets a watermark. State that grows with the number of
records is kept in queryable Parquet tables rather than in Spark's state store.

Each job checkpoints under its own root and returns the started query. By default the query processes all
available data and stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running.
"""
