"""Readers for the stored tables and for raw text files."""
