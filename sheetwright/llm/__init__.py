"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its own general interface. ``jobs`` applies
them to the tables of an input folder, and ``corpus_pipeline.py`` at the top of
the repository chains several of them.
"""
