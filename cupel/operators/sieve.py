"""Pre-filter a large table by the keys in a batch without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

# Caps the number of broadcast values, regardless of how many keys a batch has.
NUM_HASH_SLOTS = 2**22


class KeyHashFilter:
    """Filters any table to the rows whose key may be present in `batch`.

    Keys are hashed into a fixed number of slots, and the slots occupied by the batch are broadcast. As with
    a Bloom filter, false positives increase with batch size. Rows sharing a key are all kept or all dropped.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], num_slots: int = NUM_HASH_SLOTS
    ):
        # Cast to string so a key hashes identically even if two tables store it as different integer types.
        self._slot = pmod(
            xxhash64(*(col(name).cast("string") for name in keys)), num_slots
        )
        self._taken = broadcast(
            batch.select(self._slot.alias("_taken_slot")).distinct()
        )

    def passed(self, df: DataFrame) -> DataFrame:
        return df.join(self._taken, self._slot == col("_taken_slot"), "left_semi")
