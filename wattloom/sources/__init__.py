"""Readers and writers for input tables, landing directories, file dumps and stored tables."""
