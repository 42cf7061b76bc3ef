"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and packing.

The operators read documents from the columns ``doc_id`` and ``text``. The rest of tallybook does not depend on them.
"""
