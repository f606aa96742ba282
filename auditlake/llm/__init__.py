"""Preparing web and document corpora as language-model training data."""
