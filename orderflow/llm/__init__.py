"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames: fingerprints, language
identification, main-text extraction, secret scans, language-model scoring,
near-duplicate removal, source mixing, benchmark decontamination, token
counts and token record files.  ``queries`` applies each to a folder of
landed tables.
"""
