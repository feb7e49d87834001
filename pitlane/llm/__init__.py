"""Operators for preparing language-model training data at corpus scale.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies each
one to the tables of a folder.
"""
