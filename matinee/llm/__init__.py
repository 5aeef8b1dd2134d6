"""Training data preparation for language models: extract, filter, deduplicate, mix and tokenize.

Each operator is a DataFrame function in its own module; ``queries`` applies them to a directory of
tables. Nothing else in the library depends on this subpackage.

All operators process full texts of any length. Extra columns never affect an operator, regardless
of their names: it ignores them or, if it returns whole rows, passes them through unchanged. Each
operator's docstring describes how it handles nulls, empty texts, ties, duplicate rows and empty
tables.
"""
