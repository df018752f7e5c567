"""Corpus preparation for language-model training.

Each module is one operator over a table of documents or web pages: scanning
for secrets, personal data and licenses, exact, near and line deduplication,
quality scoring, benchmark decontamination, text extraction and tokenisation.
"""
