"""Apply whole batches to a history (SCD Type 2) table.

A batch has four steps:

1. ``earliest_start`` removes the key's versions from that time on and closes its remaining active ones.
2. ``update``, ordered by start and arrival, adds a version that inherits unmodified values from the active version,
   then closes the latter. It is skipped unless the key has exactly one active version and all versions start earlier.
3. ``replace`` upserts the version with that start time.
4. ``delete`` closes the key's active versions.

Whether an update applies depends on every preceding step, so a backlog cannot be reduced by an aggregation, and
applying it step by step would rewrite the table once per batch. Unchanged keys and unaffected older versions are
therefore excluded: they are neither sent to Python nor checkpointed. The remaining keys are routed by row count:

* *Regular* keys are shuffled once into small groups, and a task replays all batches on each group.
* *Hot* keys are too large for one task. Their backlog is bisected until the parts fit. A single batch that is
  still too large is applied with joins and windows that spread the key across partitions.

If the changed keys are few enough to broadcast, the excluded versions are not shuffled either.
"""

from instep.operators.replay.batches import (
    HEAVY_KEY_ROWS_SETTING,
    apply_batch,
    apply_batches,
    skipped_updates,
    update,
)

__all__ = [
    "HEAVY_KEY_ROWS_SETTING",
    "apply_batch",
    "apply_batches",
    "skipped_updates",
    "update",
]
