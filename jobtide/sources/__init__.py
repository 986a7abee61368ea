"""Readers and writers for file formats, landing folders, stored tables and databases."""
