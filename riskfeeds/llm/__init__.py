"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Nothing else in the library depends on this subpackage. Unless documented otherwise, operators read the columns
``doc_id`` (an integer) and ``text``, and handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id cannot be referenced and are dropped.
- Rows are deduplicated by id, keeping the row whose text sorts last.
- Other columns are ignored regardless of name. Filters and text transforms pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
"""
