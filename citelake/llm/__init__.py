"""Operators that turn raw documents and web pages into training data for language models.

Unless documented otherwise, all operators handle edge cases the same way:

- Only the required columns are read, so extra input columns can't cause name collisions.
- Rows with a null id are dropped, and the rest are deduplicated by id (see ``rows.deduplicate_by_key``).
- Null text is treated as an empty string, and long text is never truncated.
- Ties are broken by id, and empty input produces an empty result.
"""
