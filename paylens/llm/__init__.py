"""Operators for preparing text corpora: deduplication, scoring, redaction, mixing,
tokenisation, archives and vector search.  Nothing else in the library imports them."""
