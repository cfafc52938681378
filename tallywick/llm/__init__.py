"""Text corpus preparation for language model training.

Operators take DataFrames with `doc_id` and `text` columns unless documented otherwise, and `jobs`
applies each of them to stored tables. Nothing outside this subpackage depends on it.
"""
