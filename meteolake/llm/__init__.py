"""Operators for preparing language-model training data with Spark.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to whole tables read from a folder.
"""
