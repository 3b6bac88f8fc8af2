"""NumPy and Arrow helpers for operators that run Python code on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive positions with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort unsigned keys and return the sort indices and the sorted keys."""
    index_bits = (len(keys) - 1).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys.astype(np.uint64) << np.uint64(index_bits) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & np.uint64((1 << index_bits) - 1)).view(
        np.int64
    ), packed >> np.uint64(index_bits)


def pack_buckets(records: np.ndarray, buckets: np.ndarray) -> dict[str, pa.Array]:
    """Pack ``records`` into one binary row per ``bucket``, which is far cheaper to shuffle than a row per record."""
    order, buckets = sort_with_indices(buckets)
    starts = find_run_starts(buckets)
    packed = to_binary_array(
        records[order].view(np.uint8), np.append(starts, len(order)) * records.itemsize
    )
    return {"bucket": pa.array(buckets[starts].astype(np.int64)), "records": packed}


def unpack_buckets(
    table: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_buckets`` and return the records and the source row index of each."""
    data, offsets = get_bytes_and_offsets(
        table["records"].cast(pa.large_binary()).combine_chunks()
    )
    return data.view(record_dtype), offsets_to_parent_indices(
        offsets // record_dtype.itemsize
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, not counting each slice's last value."""
    for batch in batches:
        starts = find_run_starts(
            get_bytes_and_offsets(batch[column])[1][:-1] // max_bytes
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``max_bytes`` in ``column``, without splitting a group."""
    buffered, buffered_bytes = [], 0
    for batch in slice_batches(batches, column, max(max_bytes // 4, 1)):
        if (
            buffered_bytes >= max_bytes
            and (
                is_new_group := batch[key].to_numpy() != buffered[-1][key][-1].as_py()
            ).any()
        ):
            split_idx = int(is_new_group.argmax())
            yield pa.concat_batches([*buffered, batch.slice(0, split_idx)])
            buffered = []
            buffered_bytes = 0
            batch = batch.slice(split_idx)
        buffered.append(batch)
        buffered_bytes += len(get_bytes_and_offsets(batch[column])[0])
    if buffered:
        yield pa.concat_batches(buffered)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Arrow emits an empty token for leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets = token_lists.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
