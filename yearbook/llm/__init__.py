"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators handle edge cases the same way: null
text is treated as empty, malformed UTF-8 is decoded as U+FFFD, text is never truncated, and an empty
input table produces an empty result.
"""
