"""Training-data preparation for language models: cleaning, deduplicating, mixing and
encoding a table of documents, as Spark jobs.

Every operator takes a DataFrame and returns a DataFrame; ``queries`` applies them to a
folder of tables.  Python functions that run on executors import this package there, so
ship it to a cluster with ``--py-files`` (or install it on the nodes).
"""
