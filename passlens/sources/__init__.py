"""Readers, curation and writers of the play, schedule, roster and team tables."""
