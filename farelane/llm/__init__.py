"""Operators that turn a text corpus into training data for language models.

All operators take documents with an integer ``doc_id`` and a string ``text``, and follow these rules:

- Other columns pass through. An output column overwrites an input column of the same name.
- Rows with the same id and text are treated as one document, and all receive the same result.
- Rows with the same id but different text are distinct documents. Null ids sort last.
- Empty input returns an empty DataFrame with the usual output schema.
"""
