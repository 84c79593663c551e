"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as an empty string, but remains null in operators that rewrite text.
- IDs may be null or duplicated. Operators that keep the first document order by ID ascending, with nulls last.
- Duplicate rows are preserved and get identical results. Empty input produces empty output.
- Other columns pass through regardless of name, except that an output column replaces an input of the same name.
- Documents are not chunked. Each task needs memory for a few megabytes of text, or for its longest document.
"""
