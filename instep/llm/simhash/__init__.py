"""Group near-duplicate documents whose SimHash fingerprints are within a small Hamming distance.

1. ``fingerprint`` computes a 64-bit fingerprint per text, and identical fingerprints are deduplicated.
2. ``links`` buckets the fingerprints so that every close pair shares a bucket, and splits buckets until all are small.
3. ``bit_planes`` compares the fingerprints in a bucket, 64 at a time.
4. ``components`` merges the resulting edges into connected components.

Every step is exact: no pair within the Hamming radius is missed, regardless of corpus size.
"""

from instep.llm.simhash.groups import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
