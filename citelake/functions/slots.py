"""Hash keys into a fixed number of slots, for use where a list of the keys themselves would be unbounded."""

import math
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import crc32

from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_SLOTS = 1 << 22

# Holds the slot folder's number. Rows with this column are already partitioned to the task that writes that folder.
POSITION_COL = "_place"
# Lists with this flag are written first, regardless of their slot.
IS_SAMPLE_COL = "_is_sample"


def slots_per_folder(num_folders: int) -> int:
    return math.ceil(NUM_SLOTS / num_folders)


def hash_slot(key: Column) -> Column:
    return (crc32(key.cast("string")) % NUM_SLOTS).cast("int")


def hash_slots_numpy(keys: Iterable[str]) -> np.ndarray:
    """NumPy equivalent of :func:`hash_slot`, for use inside Python tasks."""
    return np.fromiter(map(zlib.crc32, map(str.encode, keys)), np.int64) % NUM_SLOTS


def collect_distinct_slots(keys_df: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct slots of a key column. The result is at most 16 MiB regardless of key count."""
    return np.sort(
        keys_df.select(hash_slot(keys_df[0]).alias("slot"))
        .dropna()
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
