"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from meteolake.session import stored, with_library

__all__ = ["stored", "whole_groups", "with_library"]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no run of equal ``keys`` is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
        start = batch.num_rows - 1
        # The last group starts after the last row that differs from it.
        low, high = 0, start
        while low < high:
            middle = (low + high) // 2
            if [batch.column(k)[middle].as_py() for k in keys] == last:
                high = middle
            else:
                low = middle + 1
        start = low
        if start == 0 and held and [held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in keys] == last:
            held.append(batch)
            continue
        if start or held:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)
