"""Operators for preparing language-model training text, each a job on Spark DataFrames."""
