"""Arrow and NumPy helpers for Python workers that process their input in small batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airshed.functions.columns import ColumnOrName
from airshed.llm.documents import null_to_empty

CHUNK_BYTES = 2 << 20


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8. Note that ``split`` and ``lower`` are ASCII-only on bytes."""
    return null_to_empty(text).cast("binary")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [*find_run_starts(end_offsets // chunk_bytes).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory to the OS when it finishes.

    Spark reuses Python workers across tasks, so their allocators would otherwise stay at peak size.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def map_texts(
    func: Callable, return_type: str, text: ColumnOrName, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each row's UTF-8 text bytes and ``extra_cols`` values in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @releasing_memory
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                arguments = (values.to_pylist() for values in batch[chunk].flatten())
                yield pa.array(list(map(func, *arguments)), arrow_type)

    return F.arrow_udf(apply, return_type)(F.struct(encode_utf8(text), *extra_cols))


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch so consecutive rows with the same key stay together. Runs must be bounded in size."""
    buffer = None
    for batch in batches:
        table = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        last_run_start = find_run_starts(table[key].to_numpy())[-1]
        buffer = table[last_run_start:]
        if last_run_start:
            yield table[:last_run_start]
    if buffer is not None:
        yield buffer


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices at which any key changes, starting with 0."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_run_start)


def find_run_start_per_row(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal keys."""
    starts = find_run_starts(*keys)
    return np.repeat(starts, np.diff(starts, append=len(keys[0])))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def hash_tokens(tokens: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each token."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 generator's increment and finaliser."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
