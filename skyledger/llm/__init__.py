"""Corpus operators for language-model training data: filters, detectors, near-duplicates and mixing."""
