"""Serialize arrays into a single compressed payload, for shuffling many small values between tasks."""

import numpy as np
import pyarrow as pa

from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

PayloadArray = np.ndarray | pa.Array


def serialize_arrays(**arrays: PayloadArray) -> bytes:
    """Serialize named arrays as zstd-compressed Arrow IPC. Lengths may differ; integers must be non-negative."""
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], _downcast(array))
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, PayloadArray]:
    """Deserialize a payload into named arrays: numbers as 64-bit NumPy arrays and strings as Arrow arrays."""
    batch = pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: _upcast(batch[name].flatten()) for name in batch.schema.names}


def _downcast(values: PayloadArray) -> pa.Array:
    values = values if isinstance(values, pa.Array) else pa.array(values)
    if not pa.types.is_integer(values.type):
        return values
    integers = values.to_numpy()
    return pa.array(integers.astype(np.min_scalar_type(integers.max(initial=0))))


def _upcast(values: pa.Array) -> PayloadArray:
    if pa.types.is_integer(values.type):
        return values.to_numpy().astype(np.int64)
    return values.to_numpy() if pa.types.is_floating(values.type) else values
