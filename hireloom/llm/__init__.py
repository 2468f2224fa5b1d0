"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in the library depends on this package. Unless a module says otherwise:

- A *word* is a sequence of characters other than ASCII whitespace, and null text is treated as empty.
- Text of any length is processed without truncation. An empty table gives an empty result.
- Invalid UTF-8 bytes do not cause errors: character-level operations treat them as replacement characters.
- Where order matters, documents are sorted by ``doc_id``, nulls last.
- Other columns pass through, but an input column with the same name as an output column is overwritten.
"""
