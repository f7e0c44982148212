"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions over DataFrames;
:mod:`kirana.llm.queries` applies them to the tables of a data folder.
"""
