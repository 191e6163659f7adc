"""Operators that turn a corpus of documents into language-model training
data: language identification, near-duplicate classes, benchmark
decontamination, secret scans, quality and toxicity scores, language-model
scores, packing, token files and web archives.

Nothing else in the library imports this package.
"""
