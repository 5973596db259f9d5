"""Operators that turn a text corpus into training data for language models.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as an empty string, and input text is never truncated;
- a word is a sequence of characters other than space, tab and the ASCII line and page breaks;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result. When an operator passes them through, an output column
  replaces any input column of the same name.
"""
