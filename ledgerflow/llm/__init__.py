"""Preparation of text corpora for training language models, on Spark.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of Parquet tables.  Operators add columns to the frame they are given
and leave its other columns alone.
"""
