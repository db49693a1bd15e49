"""Keyword search by cosine similarity. Hits are ordered by score rounded to nine decimals, then by id."""
