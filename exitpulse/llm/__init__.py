"""Operators for preparing language-model training data.

Each module holds one operator as a DataFrame -> DataFrame function, and a
``report`` style function of ``(spark, root)`` that applies it to a whole table
with production parameters. Nothing else in the library imports this package.
"""
