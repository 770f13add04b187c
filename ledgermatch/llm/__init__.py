"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. Documents have a `doc_id` and a
`text`; a null text counts as empty. Other columns are ignored unless an
operator says otherwise. `jobs` applies the operators to the tables of a lake
folder. Nothing else in the library imports this package.
"""
