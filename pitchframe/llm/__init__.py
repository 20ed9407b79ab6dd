"""Operators that prepare a text corpus for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` and
returns a DataFrame. Other columns, whatever their names, are ignored.
"""
