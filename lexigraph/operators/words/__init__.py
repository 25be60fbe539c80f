"""Operators on text corpora.

A corpus is any DataFrame with a ``text`` column. Some operators also use its ``page`` or
``written_at`` column. A stop word list is a DataFrame with a ``word`` column, or ``None`` to
disable stop word filtering.
"""
