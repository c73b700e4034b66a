"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with `doc_id` and `text` columns and follows these rules:

- Null text is treated as an empty string, and empty input produces empty output.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Where order matters, documents are sorted by `doc_id`, nulls first. Different texts with the same
  id are distinct documents, with a hash of the text as the tiebreaker. Rows with the same id and
  text are treated as one document and all receive the same result.
"""
