"""Operators that prepare a text corpus for training language models.

A document is a row with an integer ``doc_id`` and a ``text``. See :mod:`airshed.llm.documents` for
how all operators handle nulls, duplicate rows and extra columns. The rest of the library does not
depend on this package.
"""
