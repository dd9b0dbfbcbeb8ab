"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and text of any length is processed without truncation;
* an empty input produces an empty result;
* when input columns are preserved, an output column overwrites an input column of the same name,
  and all other columns pass through unchanged, regardless of their names.

Nothing outside this package depends on it.
"""
