"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` column and a
`text` column, returns one row per document, and adds its results as columns. Output columns
overwrite input columns of the same name, and all others pass through. Texts are never truncated.
No other part of the library depends on this package.
"""
