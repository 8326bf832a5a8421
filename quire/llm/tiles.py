"""Groups of rows that must meet in one task, cut into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 4096


def in_tiles(rows: DataFrame, key: str, member: str = "doc", most: int = TILE) -> DataFrame:
    """Rows with a ``tile`` number; a key with more than one tile's rows gets a tile per pair of blocks.

    Any two members of a key then meet in a tile, and no tile holds more than two blocks.
    """
    large = (
        rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > most)
        .select(key, F.ceil(F.col("n") / most).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        rows.join(large, key, "left").withColumn("block", F.coalesce(block, F.lit(0))).withColumn("other", other)
        .withColumn("tile", F.struct(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
        .drop("blocks", "block", "other").withColumn("tile", F.xxhash64(key, "tile.a", "tile.b"))
    )


def whole_tiles(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup frames sorted by ``tile`` so that no tile is split; with the row where each tile begins."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        tile = frame.tile.to_numpy()
        last = int(np.searchsorted(tile, tile[-1]))
        if last or held and held[-1].tile.iloc[-1] != tile[0]:
            whole = pd.concat([*held, frame[:last]], ignore_index=True)
            held = []
            yield whole, _beginnings(whole.tile.to_numpy())
        held.append(frame[last:])
    if held:
        whole = pd.concat(held, ignore_index=True)
        yield whole, _beginnings(whole.tile.to_numpy())


def _beginnings(tile: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
