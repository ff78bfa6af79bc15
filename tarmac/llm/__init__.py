"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, sharding.

Each module holds one operator with a general interface, and next to it a function
``f(spark, data_dir) -> DataFrame`` that applies it to the tables of a data folder.
"""
