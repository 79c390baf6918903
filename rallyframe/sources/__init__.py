"""Readers and writers for source text files, stored tables and the shared scratch directory."""
