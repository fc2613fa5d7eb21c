"""Operators that turn raw text into training data for language models. See README.md in this folder.

Document operators read the ``doc_id`` and ``text`` columns. Ids may be duplicated or null: where rows must be
distinguished, the composite key is (``doc_id``, ``text``), with null ids sorted last.
"""
