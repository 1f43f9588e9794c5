"""Text preprocessing for language model training: filter, deduplicate, mix, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as an empty string. Additional columns may have any name: operators that return
documents pass them through, overwriting only those that share a name with an output column.
"""
