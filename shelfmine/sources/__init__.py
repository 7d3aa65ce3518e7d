"""Readers and writers for input tables, text folders, word lists and job results."""
