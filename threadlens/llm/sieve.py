"""A fixed-size set of ids that tasks use to skip most rows before a join.

The set may hold too much but never too little, so a join on the exact ids follows.  It takes
two megabytes however many ids it was built from; with very many it only skips fewer rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


class Sieve:
    def __init__(self, ids: DataFrame, column: str):
        """Build the set from the 64-bit ids in ``column``."""
        place = F.pmod(F.col(column), F.lit(BITS))
        held = (ids.select(place.cast("int").alias("place"))
                .groupBy(F.shiftright("place", 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, place & 63)")).alias("bits")).toPandas())
        self.words = np.zeros(BITS // 64, np.int64)
        self.words[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)

    def holds(self, ids: np.ndarray) -> np.ndarray:
        """For each id, False only if it is certainly not in the set."""
        place = ids.astype(np.int64) % BITS
        return (self.words[place >> 6] >> (place & 63)) & 1 == 1

    def may_hold(self, column: str) -> Column:
        """``holds`` for the ids in ``column``; only they are handed to Python, not the rest of a row."""
        return F.pandas_udf(lambda ids: pd.Series(self.holds(ids.to_numpy())), "boolean")(F.col(column))
