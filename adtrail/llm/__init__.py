"""Text operators for preparing language-model training data.

Each module holds one operator over plain DataFrames; ``jobs`` applies them
to the tables of a data folder. Nothing else in the library imports this
subpackage.
"""
