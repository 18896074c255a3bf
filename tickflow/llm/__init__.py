"""Preparing text corpora for training: filters, deduplication, extraction and encoding.

Every operator takes and returns DataFrames; :mod:`tickflow.llm.jobs` applies
them to the tables of a data folder.
"""
