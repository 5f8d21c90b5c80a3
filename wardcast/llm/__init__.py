"""Text corpus preparation for language model training: filtering, deduplication, search and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Operators
that return documents pass extra columns through, overwriting any that share a name with an output
column. Operators that return a report ignore extra columns. Empty input produces an empty result.
"""
