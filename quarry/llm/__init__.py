"""Operators for preparing language-model training text.

Every operator takes DataFrames and returns DataFrames; Spark partitions and
shuffles the work, and tasks handle Arrow batches with NumPy.  Nothing else in
the library imports this subpackage.
"""
