"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface; `queries` applies them
to the tables of a folder. All of them share these rules: where rows are matched or returned by
their id, one whose id is null takes no part, while functions that add a column keep every row; a null
text counts as an empty text, repeated rows are treated like any other row
(unless the operator says otherwise), columns an operator does not name are ignored, and an
empty table gives an empty result with the same columns.
"""
