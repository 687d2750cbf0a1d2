"""Operators that prepare web text for language-model training.

Each module holds one operator with its general interface and a thin query
``name(spark, tables_dir)`` that applies it to a stored table.  Nothing
outside this package imports it.
"""
