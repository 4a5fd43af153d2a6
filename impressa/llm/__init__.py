"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents; `queries` applies
them to the tables of a data folder, and `corpus_pipeline.py` chains some of
them into one job. Nothing else in the library imports this subpackage.
"""
