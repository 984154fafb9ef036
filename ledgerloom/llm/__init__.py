"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text``; other
columns are ignored unless a function says that it carries them) and returns
one.  Null texts count as empty unless stated otherwise.
"""
