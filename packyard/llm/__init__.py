"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. `queries` runs each operator on a directory
of tables with production settings. See this package's README.md for the algorithms.
"""
