"""Training data preparation for language models. Nothing else in the library imports this subpackage.

A document table has an integer ``doc_id`` column and a ``text`` column. All operators follow these rules, plus any
listed in their own docstrings:

- Null text is treated as empty, input text is never truncated, and an empty table produces an empty result.
- Each input row produces one output row. Rows with the same id and text are one document and get the same result.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct documents, ordered by hash.
- Extra columns do not affect an operator. An input column with the same name as an output column is overwritten.

See ``README.md`` in this directory for a description of the operators.
"""
