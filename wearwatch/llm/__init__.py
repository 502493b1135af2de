"""Preparation of text corpora for training language models: filtering, deduplication, scoring, mixing and export.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on this package.
"""
