"""Exact substring deduplication: remove all repeated substrings of a given length from a corpus (Lee et al., 2022).

A *window* is a suffix truncated to that length. Equal windows are adjacent in a suffix array, but the array for a whole
corpus would not fit on one machine. It is built in many small partitions instead, with equal windows always co-located:

1. ``anchors`` finds each window's anchor (minimizer), the short substring with the minimum hash. Consecutive windows
   with the same anchor form a *segment*. Duplicate anchors are found without shuffling any text.
2. ``removal`` shuffles the bytes of only the segments with a duplicate anchor, bucketed by anchor.
3. ``suffix_sort`` sorts the suffixes of a bucket by comparing hashes, and verifies the result against the bytes.
4. ``buckets`` finds the duplicates in the sorted order. An oversized bucket is sorted in parts, which forward their
   distinct windows to finer-grained buckets.
"""

from instep.llm.substrings.removal import remove_repeated_substrings

__all__ = ["remove_repeated_substrings"]
