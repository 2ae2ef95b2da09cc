"""Text corpus preparation for language-model training: filtering, deduplication, search, mixing and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* Null text is treated as empty, and texts of any length are processed without truncation.
* Each row is a separate document, even if its id is null or duplicated, and produces one output row.
* Other columns are ignored regardless of name; functions that return the documents themselves preserve them.
* Empty input produces empty output with the usual schema.
"""
