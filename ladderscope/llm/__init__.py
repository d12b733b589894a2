"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables and derives digests.
``words`` and ``storage`` are shared helpers. Texts are always processed whole.
"""
