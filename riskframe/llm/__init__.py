"""Training-data operators: filtering, deduplication, mixing, formatting and packing of text corpora.

Each module holds one operator with a general interface over DataFrames, and the jobs that
apply it to a folder of tables. Nothing else in the library imports this subpackage.
"""
