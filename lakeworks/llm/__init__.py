"""Operators that turn a raw text corpus into training data for language models.

Unless an operator states otherwise, *documents* is a table with an integer ``doc_id`` and a string
``text``, and these conventions apply:

* Other columns are ignored or passed through unchanged, regardless of their names.
* Null text is treated as empty. Texts are always processed in full.
* A null ``doc_id`` is allowed and sorts last wherever order matters.
* Rows with the same ``doc_id`` and ``text`` are duplicates of one document, and each gets the same
  report row. Rows with the same id but different text are distinct documents.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
