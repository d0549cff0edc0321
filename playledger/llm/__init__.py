"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Operators take a *documents* DataFrame with an
integer ``doc_id`` column and a ``text`` column, and follow these conventions:

* Null text is treated as an empty string. Text is never truncated.
* A null ``doc_id`` is a valid id and sorts last. Ids need not be unique.
* Other columns are never read. When an operator passes input columns through, its output columns
  overwrite any with the same name.
* Empty input produces an empty result with the usual schema.
"""
