"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents; ``jobs`` applies them to a folder
of tables with production settings. Nothing else in the library imports this package.
"""
