"""Corpus preparation for LLM training: filtering, deduplication, redaction and tokenisation.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read only their
documented columns, so other columns may have any name, and they process every text in full.
Null text is treated as an empty string, and empty input produces an empty result.
"""
