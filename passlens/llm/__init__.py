"""Preparation of text corpora for language-model training: filtering,
deduplication, decontamination, scoring, search and mixing."""
