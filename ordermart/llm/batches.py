"""Arrow UDF wrappers and shared array helpers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import ordermart

# Serialize the code with each task so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(ordermart)

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sanitize_utf8(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a vectorized UDF that applies `func` to whole Arrow arrays.

    The UDF is marked nondeterministic so Spark does not copy it into a filter and run it twice.
    """

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, return_type).asNondeterministic()


def make_scalar_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Create a UDF like `make_batch_udf`, but apply `func` to one Python value at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        lambda values: pa.array(map(func, values.to_pylist()), arrow_type), return_type
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list values and their boundary offsets. Null lists count as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def hash_combine(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values into running hashes. The result is order-dependent."""
    state = (state ^ values) * GOLDEN_RATIO_64
    state ^= state >> np.uint64(32)
    state *= GOLDEN_RATIO_64
    return state
