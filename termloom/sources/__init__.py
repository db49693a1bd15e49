"""Readers and writers for line-delimited files, document folders, reports and stored tables."""
