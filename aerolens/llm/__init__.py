"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or pages):
fingerprints, WARC archives, near-duplicates, toxicity, licences, quality,
language, personal data, sequence packing and benchmark leaks.  ``jobs`` has
the jobs that read a data folder and apply them.
"""
