"""Text corpus preparation for language-model training: filtering, deduplication, mixing, encoding and search.

Documents are rows with ``doc_id`` and ``text``. Nothing else in panelkit depends on this package.
"""
