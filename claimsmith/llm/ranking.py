"""The highest scores: within a block by selection, then over all blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores in no order; of equal scores the earliest."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def ranked(found: DataFrame, group: str, number: str, k: int) -> DataFrame:
    """Keep the ``k`` rows of each group with the highest ``score``, ties to the
    smallest ``number``, and add their ``rank`` from 1."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), F.asc_nulls_last(number))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
