"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``reports``
holds the jobs that apply them to whole tables.  Nothing outside this
subpackage imports it.
"""
