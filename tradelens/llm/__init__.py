"""Operators that prepare document collections for language-model training.

Every operator takes a DataFrame of documents with an integer id column and a
text column (``doc_id`` and ``text`` unless told otherwise) and reads whole
texts. Nothing outside this subpackage imports it.
"""
