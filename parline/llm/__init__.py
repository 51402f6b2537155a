"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`parline.llm.jobs` applies
them to the tables of a folder with production parameters.
"""
