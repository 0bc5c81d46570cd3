"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

All operators follow these conventions, in addition to those in their own docstrings:

* Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
* Each input row produces one output row, including duplicates, unless the operator is meant to drop rows.
* Output columns overwrite input columns of the same name. Unrelated columns do not affect the result.
* Empty input produces an empty table with the usual output schema.
"""
