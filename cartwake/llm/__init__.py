"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Nothing else in the library imports this package. See ``documents`` for the operators' input schema.
"""
