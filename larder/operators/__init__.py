"""DataFrame operators.

The operators share a common schema: ``id`` (a unique key), ``cuisine`` (the class, null if
unknown) and ``tokens`` (a non-null array of strings). ``operators.tokenize`` produces this
schema from recipes or any other labelled text.
"""
