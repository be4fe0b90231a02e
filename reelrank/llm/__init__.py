"""Operators that turn a raw text corpus into training data for a language model.

Each operator is a module of DataFrame transformations; `queries` applies them to the stored
tables. Nothing else in the library depends on this package.
"""
