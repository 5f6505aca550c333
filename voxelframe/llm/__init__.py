"""Operators for preparing text corpora: quality scoring, sharding, vector search, near-duplicate
detection, secret and licence scans, source mixing and token files.

Each module holds one operator with its own general interface; ``queries`` applies them to the
tables of a folder.
"""
