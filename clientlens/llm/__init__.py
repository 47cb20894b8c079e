"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames; ``jobs`` applies the
operators to a folder of tables with their production settings.
"""
