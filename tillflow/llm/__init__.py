"""Operators for preparing text corpora for language-model training.

Tokenizing and packing, language identification, quality rules, duplicate
removal at several levels, personal data, vector search and web archives.
Each module holds one operator with its own interface; ``queries`` applies
the operators to the tables of a corpus folder.
"""
