"""Operators that clean, label and pack text documents for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and returns a DataFrame.  Rows without a ``doc_id`` cannot be referred to and
are left out; a null text counts as an empty one.
"""
