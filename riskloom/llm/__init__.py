"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text``. No operator reads any other
column, whatever its name; those that return documents pass the other columns through unchanged.

The classifiers and the contamination detector return a column that depends only on the text. Null
or duplicate ids therefore have no effect, duplicate rows get the same result, and empty input
produces empty output.
"""
