"""Pack records into binary arrays to reduce shuffle size.

Some operators shuffle a record for nearly every word in the corpus. As individual Spark rows, these would be several
times larger than the text, so each task emits one row per destination `slot` (hash bucket), with the records packed as
raw bytes.
"""

import numpy as np
import pyarrow as pa

from payoutlake.llm.arrays import pack_binary, runs


def hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_slots` slots, preserving sort order."""
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def bundle_by_slot(slots: np.ndarray, **records: np.ndarray) -> pa.Table:
    """Return one row per run of equal `slots`, packing the matching slice of each array into a binary column."""
    starts, _ = runs(slots)
    offsets = np.append(starts, len(slots))
    return pa.table(
        {
            "slot": slots[starts],
            **{name: pack_binary(values, offsets) for name, values in records.items()},
        }
    )


def with_sender_column(group: pa.Table, key_col: str, bundles: pa.Table) -> pa.Table:
    """Add the originating group's `key_col` to `bundles`, so results can be routed back to that group."""
    return bundles.append_column(key_col, pa.repeat(group[key_col][0], len(bundles)))
