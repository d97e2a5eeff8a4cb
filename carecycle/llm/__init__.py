"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames with its own parameters, and a job
of ``(spark, data_folder)`` that applies the operator to the tables of a folder.
"""
