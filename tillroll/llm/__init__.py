"""Preparing text for language-model training: cleaning, de-duplication, counting, encoding and packing.

Operators take a DataFrame of documents with at least ``doc_id`` and ``text``;
``queries`` applies them to a folder of tables.
"""
