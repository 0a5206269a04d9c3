"""Text corpus preprocessing for language model training: filtering, deduplication, scans and packing.

Operators take a DataFrame of documents and the names of its integer id and text columns. Other columns
are never read, so they cannot collide with output columns. Null text is treated as an empty string.
"""
