"""Operators that turn a text corpus into training data for language models.

Operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and texts of any length are processed without truncation.
- Rows without a ``doc_id`` can't be identified in the output, so they are excluded from processing and results.
- Duplicate rows each produce their own output row, and empty input produces empty output.
- Other columns have no effect, regardless of their names. Operators that return documents pass them through.
"""
