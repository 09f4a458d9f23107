"""Corpus preparation for language-model training: archives, filters, deduplication, scoring and mixing.

A *document table* has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Null text is treated as empty, and texts are processed in full regardless of length.
- Ids may be duplicated or null. Rows are keyed by id and text, and null ids sort last.
- Duplicate rows (same id and text) all count towards corpus statistics and all get the same result.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Empty input produces an empty table with the usual schema.

Nothing outside this package depends on it.
"""
