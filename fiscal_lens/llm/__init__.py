"""Operators that prepare a text corpus for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies each of them to the tables of one folder.
"""
