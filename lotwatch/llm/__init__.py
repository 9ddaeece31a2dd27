"""Operators that prepare a text corpus for training language models.

Each top-level module is a Spark job or a shared helper. ``arrays`` contains the NumPy
routines called by their tasks, and ``queries`` runs each job on a directory of tables.
Nothing else in the library depends on this package.
"""
