"""Operators for preparing language-model training text.

Each module holds one operator over a ``documents``-like DataFrame (``doc_id``,
``text`` and any further columns, which are ignored); ``queries`` applies them
to a folder of tables.  Texts are processed whole.  A null text counts as an
empty one, and an empty table gives an empty result, unless a module says
otherwise.
"""
