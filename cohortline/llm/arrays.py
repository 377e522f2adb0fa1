"""Arrow and numpy helpers for code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that weigh at most `limit`; a heavier row is a run of its own."""
    totals = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(totals, totals[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut never-null `texts` into runs of at most `max_bytes`, without cutting any text."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """`batches` cut down to at most `max_bytes` of their column `text`, or one row."""
    return split_batches(
        batches, lambda batch: pc.binary_length(batch["text"]), max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    weigh: Callable[[pa.RecordBatch], pa.Array],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """`batches` cut down to rows that weigh at most `limit` together, or one row."""
    for batch in batches:
        for rows in slice_by_weight(weigh(batch).to_numpy(), limit):
            yield batch[rows]
        # Arrow would keep what it has freed, also while the worker idles between tasks.
        pa.default_memory_pool().release_unused()


def offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets that part never-null `texts`, and their bytes end to end, uncopied."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where runs of these `sizes` start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of runs of these `sizes`: the number of its run and its place in it."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: bytes) -> pa.LargeBinaryArray:
    """`data` cut into byte strings at `offsets`, uncopied."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_into_lists(name: str, addresses: np.ndarray, columns: dict) -> pa.RecordBatch:
    """A row per distinct address, ascending, with its values of `columns` as lists in their order.

    Addresses are not negative. A shuffle moves such parcels at a fraction of the cost of rows.
    """
    narrow = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    borders = np.append(
        np.flatnonzero(np.diff(addresses[order], prepend=-1)), len(order)
    )
    lists = {
        column: to_list_array(borders, values.take(order))
        for column, values in columns.items()
    }
    return pa.record_batch({name: addresses[order[borders[:-1]]], **lists})


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """One list for each run of `lists` between two `offsets`."""
    return to_list_array(lists.offsets.to_numpy()[offsets], lists.values)
