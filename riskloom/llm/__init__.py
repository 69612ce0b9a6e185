"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a long ``doc_id`` and a string ``text``. Nothing else in the library depends
on this subpackage.
"""
