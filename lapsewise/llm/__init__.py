"""Text corpus preparation for language-model training: filter, deduplicate, audit, mix, tokenise and pack.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. They read only the
columns they reference, so other columns can have any name. Null text is treated as an empty string.
"""
