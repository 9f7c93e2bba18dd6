"""Exact substring deduplication: remove later occurrences of long substrings (Lee et al., 2022).

Suffixes are ranked by prefix doubling, only up to the minimum duplicate length:

1. `screen` filters out text that provably has no duplicates, which is most of a corpus.
2. `first_ranks` concatenates the remaining text and ranks its suffixes by their first few bytes.
3. `doubling` sorts rank pairs at increasing offsets, until all prefixes are unique or long enough.
4. `dedup` removes the substrings that have the same rank as an earlier position.

Hashes are only used to select and partition candidates. Everything that is removed has been
compared byte by byte.
"""
