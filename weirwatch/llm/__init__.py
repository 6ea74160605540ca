"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents (``doc_id``, ``text``) or vectors. Unless documented otherwise:

* Null text is treated as an empty string, and invalid UTF-8 is decoded with replacement characters.
* Texts are not truncated. A task needs enough memory for one block of texts, or for its longest text.
* Operators that add columns preserve all rows and other columns, and overwrite existing columns with
  the same names. Duplicate rows get identical results, and empty input produces empty output.

The rest of the library does not depend on this package.
"""
