"""Operators that prepare text corpora for language-model training.

This package depends on the library's shared helpers, but no other part of the library imports it.
Operators that add columns overwrite input columns of the same name and pass all others through.
"""
