"""Prepare LLM training data from a text corpus. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one result, including duplicate rows and rows with a null ID, and empty input produces
  empty output;
- extra columns, regardless of name, are ignored by operators that report on documents and passed through by those
  that filter or transform them.
"""
