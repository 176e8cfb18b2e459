"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Columns they add replace input columns of the same name.
Other columns are either passed through unchanged or ignored, as documented for each operator.
"""
