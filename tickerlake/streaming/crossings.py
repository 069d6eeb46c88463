"""Days on which a close crosses its moving average, reported while bars
stream in.

The closes of each ticker are kept as keyed state, so no stored history is
read again.  A bar that arrives late can only change crossings from its own
day on; the state's update says which these are, and the table replaces them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickerlake.schemas import MA_FRAMES, MEAN_TYPE, PRICE_TYPE
from tickerlake.sources.library import find_library
from tickerlake.sources.store import TableStore
from tickerlake.streaming.runner import run_available

CROSSINGS_SCHEMA = f"ticker STRING, stock_date DATE, direction STRING, close {PRICE_TYPE}, ma_6m {MEAN_TYPE}"
CROSSINGS_TABLE = "gold.average_crossings"
SIX_MONTHS = next(before for name, _, before in MA_FRAMES if name == "ma_6m")
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A NULL close, which takes a slot in the average's frame.
NO_CLOSE = np.iinfo(np.int64).min


def crossings(closes: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that cross their average, +1 for up and -1 for down, and all
    averages.

    ``closes`` are hundredths in order of days; averages are millionths over
    the row and the ``before`` rows ahead of it, rounded half up."""
    known = closes != NO_CLOSE
    sums, counts = (np.concatenate([[0], np.cumsum(c)]) for c in (np.where(known, closes, 0), known))
    ends = np.arange(1, len(closes) + 1)
    starts = np.maximum(ends - before - 1, 0)
    total, n = (sums[ends] - sums[starts]) * 10_000, np.maximum(counts[ends] - counts[starts], 1)
    averages = np.sign(total) * ((2 * np.abs(total) + n) // (2 * n))
    side = np.where(known, np.sign(np.where(known, closes, 0) * 10_000 - averages), 0)
    sided = np.flatnonzero(side)
    crossed = sided[1:][side[sided[1:]] != side[sided[:-1]]]
    return crossed, side[crossed], averages


class Crossings(StatefulProcessor):
    """Keeps a ticker's days and closes as two packed arrays, a few KB for
    each year."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getValueState("history", "days BINARY, closes BINARY")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        held = self.history.get()
        days, closes = (np.frombuffer(part, np.int64) for part in held) if held else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        # Of the bars of one day the one that came last counts.
        days, closes = np.concatenate([days, new["day"].to_numpy()]), np.concatenate([closes, new["cents"].to_numpy()])
        days, last = np.unique(days[::-1], return_index=True)
        closes = closes[::-1][last]
        self.history.update((days.tobytes(), closes.tobytes()))
        first = int(new["day"].min())
        at, direction, averages = crossings(closes, SIX_MONTHS)
        at, direction = at[days[at] >= first], direction[days[at] >= first]
        # The first row only says from which day on crossings are replaced.
        found = {"day": [first, *days[at]], "direction": [0, *direction], "cents": [0, *closes[at]], "average": [0, *averages[at]]}
        yield pd.DataFrame({"ticker": key[0], **found})

    def close(self) -> None:
        pass


def average_crossings_stream(store: TableStore, bars: DataFrame, checkpoint: str, table: str = CROSSINGS_TABLE) -> DataFrame:
    """Per ticker, the days on which its close went above its six-month
    average (``up``) or below it (``down``), kept current as ``bars`` stream
    in, in any order.

    A micro-batch that is replayed after a failure gives the same table.
    Prices must stay under a billion.
    """
    spark = bars.sparkSession
    find_library(spark)
    cents = F.coalesce((F.col("close") * 100).cast("long"), F.lit(NO_CLOSE))
    typed = bars.select("ticker", F.unix_date("stock_date").cast("long").alias("day"), cents.alias("cents"))
    changes = typed.groupBy("ticker").transformWithStateInPandas(Crossings(), "ticker STRING, day LONG, direction INT, cents LONG, average LONG", "Update", "None")

    def write(batch: DataFrame, _id: int) -> None:
        batch = batch.checkpoint(eager=True)
        since = batch.where("direction = 0").select("ticker", F.date_from_unix_date(F.col("day").cast("int")).alias("_since"))
        fresh = batch.where("direction != 0").select(
            "ticker", F.date_from_unix_date(F.col("day").cast("int")).alias("stock_date"), F.when(F.col("direction") > 0, "up").otherwise("down").alias("direction"),
            (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast(PRICE_TYPE).alias("close"), (F.col("average") / F.lit(1_000_000).cast("decimal(7,0)")).cast(MEAN_TYPE).alias("ma_6m"),
        )
        if not store.exists(table):
            store.overwrite_bucketed(table, fresh)
            return
        columns = fresh.columns

        def renew(current: DataFrame) -> DataFrame:
            earlier = current.join(since, "ticker", "left").where(F.col("_since").isNull() | (F.col("stock_date") < F.col("_since")))
            return earlier.select(*columns).unionByName(fresh)

        store.upsert_touched(table, since, renew)

    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)  # the provider that keyed state needs
    try:
        run_available(changes, checkpoint, write, output_mode="update")
    finally:
        spark.conf.set(STATE_PROVIDER, before)
    return store.read(table) if store.exists(table) else spark.createDataFrame([], CROSSINGS_SCHEMA)
