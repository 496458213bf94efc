"""Operators for preparing language-model training data: near-duplicate removal, archive writing,
exact vector search, language-model and quality scoring, licence scans, source mixing,
byte-level tokenisation and main-text extraction."""
