"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Operators named ``with_...`` preserve all rows and columns
and add one column, replacing any with the same name. The others read only the columns they need, so extra input
columns never cause name collisions. Nothing else in the library imports this subpackage.
"""
