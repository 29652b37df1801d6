"""Training corpus preparation: extraction, filtering, deduplication, tokenization and packing.

All operators handle edge cases the same way, unless their docstrings say otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Operators that only add columns work row by row, so they need no ids and keep duplicate rows.
- Operators that work across rows use the id as the key. They drop rows with a null id and
  deduplicate the rest by id (see `tables.deduplicate_by_key`).
- Extra columns are allowed. Where they pass through, output columns replace any of the same name.
- An empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
