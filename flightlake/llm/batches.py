"""Reading sorted partitions group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups with the rows where groups start, closed by the row count.

    Batches come sorted by the integer column ``key``. About one batch is held at a time, or
    one group if that is larger.
    """

    def closed() -> tuple[pa.Table, list[int]]:
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        return table, [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(keys)]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))  # all groups but the last are complete
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield closed()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield closed()
