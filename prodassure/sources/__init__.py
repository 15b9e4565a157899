"""Readers for the input tables, CSV return files, and run folders for written tables."""
