"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies them to
whole tables, and ``corpus_pipeline.py`` chains five of them into one corpus build.
"""
