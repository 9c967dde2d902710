"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and metadata).
Operators take DataFrames and return DataFrames; :mod:`gradewise.llm.jobs` applies them with
production settings to the tables of one folder. Nothing else in the library imports this
subpackage.
"""
