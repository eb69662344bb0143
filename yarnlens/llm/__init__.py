"""Preparation of text corpora for language-model training.

Cleaning, classification, deduplication, tokenization and packing of document
tables, one module per operator; :mod:`yarnlens.llm.queries` applies each to a
folder of tables.
"""
