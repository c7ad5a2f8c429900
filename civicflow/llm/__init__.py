"""Preparing text corpora for language-model training, as Spark jobs.

Filters, deduplicators, a packer and archive readers over a table of
documents.  Every operator takes DataFrames and returns a DataFrame;
``jobs`` holds ready-to-run functions over a data folder.
"""
