"""Preparing text corpora for language-model training, on Spark DataFrames.

Each module holds one operator over a table of documents (doc_id, text); ``queries``
holds one function per job taking (spark, folder of tables).
"""
