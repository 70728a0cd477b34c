"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator with its general interface; ``queries`` applies
the operators to the tables of a folder and reduces their outputs to digests.
"""
