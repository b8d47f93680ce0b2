"""Preparation of language-model training data: cleaning, deduplication, scoring, mixing and retrieval.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to a folder of tables.
"""
