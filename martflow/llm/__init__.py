"""Operators for preparing large text corpora for language-model training.

Each module holds one operator over plain DataFrames; :mod:`martflow.llm.jobs`
applies them to the tables of a folder.  Nothing else in the library uses this
subpackage.
"""
