"""Trade files as a stream: legs, daily turnover and positions kept current.

Daily trade files land in a folder per layout. Structured Streaming reads them
in arrival order and hands each micro-batch to ``TradeBatchWriter.write``:

1. the batch's rows are de-duplicated, among themselves and against rows stored
   by earlier batches (only the dates that the batch touches are read back, since
   equal rows share a date), cleaned, and stored by date. One shuffle serves all this;
2. the legs of the new rows and their turnover per date and symbol are written
   under ``batch=<id>``;
3. every month that the batch touched gets a new snapshot of what each account and
   symbol moved in it. This reads the trades of those months, never the whole history.

The latest snapshot of a month is complete. So months add up to the current positions
and their lowest balances without merging versions of a row.

Every output of batch ``N`` is written by overwriting its own ``batch=N``
folder and reads only batches before ``N``. If the stream stops mid-batch,
Spark replays batch ``N`` from its checkpoint with the same files and the
folders are rewritten with the same rows: each file counts exactly once.

The current tables are views over those folders (``legs``, ``turnover``,
``positions``, ``current_positions``, ``invalid_holdings``): appends plus a merge on read. A late row
is simply part of a later batch; it lands on its own trade date, so the views
change that date's turnover and that date's and every later balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeledger.functions.numbers import MONEY_SUM_TYPE, month_of
from tradeledger.operators import activity as act
from tradeledger.operators import positions as pos
from tradeledger.operators import trades as tr
from tradeledger.operators.symbols import SymbolRules
from tradeledger.operators.universe import keep_in_universe
from tradeledger.plans.incremental import path_exists
from tradeledger.sources import sinks
from tradeledger.sources.tables import conform_trades

# Stored layouts, each with the ``batch`` partition column. Reads name the
# schema, so a batch that added no rows (an empty folder) reads as empty.
STORED_SCHEMAS = {
    "clean_trades": "date int, symbol string, buyerAccountId bigint, sellerAccountId bigint, "
                    "nTradeShares bigint, tradePrice bigint, tradeSettlementValue decimal(36,7), "
                    "buyerBroker bigint, sellerBroker bigint, buyerBrokerGroup bigint, "
                    "sellerBrokerGroup bigint, raw_symbol string",
    "legs": "date int, symbol string, accountId bigint, nTradeShares bigint, settlementValue decimal(36,7), "
            "cashOut decimal(36,7), cashIn decimal(36,7)",
    "turnover": "date int, symbol string, n_trades bigint, shares bigint, value decimal(38,7)",
    "balance_snapshots": "accountId bigint, symbol string, date int, moved double, lowest double, "
                         "cashOut decimal(38,7), cashIn decimal(38,7), month int",
}

# A trading day is dealt out to this many tasks.
SHARES_OF_A_DAY = 4


class TradeBatchWriter:
    """Writes every micro-batch's outputs under ``state_dir``.

    ``universe``, ``ratios`` (adjustment ratios) and ``opening`` (adjusted
    opening holdings) are static inputs joined to each batch. They are stored
    first, so that no batch computes them again.
    """

    def __init__(self, spark: SparkSession, state_dir: str, rules: SymbolRules,
                 universe: DataFrame, ratios: DataFrame, opening: DataFrame):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.rules = rules
        self.universe = sinks.stored(universe, "stream-universe")
        self.ratios = sinks.stored(ratios, "stream-ratios")
        self.opening = sinks.stored(opening, "stream-opening")

    def path(self, table: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def _stored(self, table: str, before: int | None = None) -> DataFrame | None:
        if not path_exists(self.spark, self.path(table)):
            return None
        schema = f"{STORED_SCHEMAS[table]}, batch int"
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df if before is None else df.filter(F.col("batch") < before)

    def _write(self, df: DataFrame, table: str, batch_id: int, partition_by: str | None = None) -> DataFrame:
        """Replace the batch's folder of ``table`` and read it back, which
        also cuts the lineage back to the stream's source files."""
        writer = (df.select(*[f.split(" ")[0] for f in STORED_SCHEMAS[table].split(", ")]).write.mode("overwrite")
                  .option("partitionOverwriteMode", "static").option("compression", "zstd"))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(table, batch_id))
        return self.spark.read.schema(STORED_SCHEMAS[table]).parquet(self.path(table, batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of merged-layout trade rows."""
        dates = [r.date for r in rows.select("date").distinct().collect()]
        fresh = self._new_trades(rows, dates, batch_id).sortWithinPartitions("date", "symbol")
        in_universe = self._in_universe(self._write(fresh, "clean_trades", batch_id, partition_by="date"))
        self._write(tr.trade_legs(in_universe), "legs", batch_id)
        self._write(act.symbol_daily_turnover(in_universe), "turnover", batch_id)
        months = sorted({d // 100 for d in dates if d is not None})
        self._write(self._month_balances(months, batch_id), "balance_snapshots", batch_id, partition_by="month")

    def _in_universe(self, trades: DataFrame) -> DataFrame:
        return keep_in_universe(trades.select(*tr.CLEAN_TRADE_COLUMNS), self.universe)

    def _new_trades(self, rows: DataFrame, dates: list[int], batch_id: int) -> DataFrame:
        """Cleaned rows that no earlier batch has stored, once each.

        Rows are compared with their raw symbol, NULLs as equal. They are dealt out
        by date, which is also how they are stored.
        """
        sent = tr.project_trades(rows).withColumn("known", F.lit(False))
        earlier = self._stored("clean_trades", before=batch_id)
        if earlier is not None:
            known = earlier.filter(F.col("date").isin(dates)).withColumn("symbol", F.col("raw_symbol"))
            sent = sent.unionByName(known.select(*tr.CLEAN_TRADE_COLUMNS, F.lit(True).alias("known")))
        new = (sent.withColumn("share", F.pmod("buyerAccountId", F.lit(SHARES_OF_A_DAY))).repartition("date", "share")
               .groupBy("share", *tr.CLEAN_TRADE_COLUMNS).agg(F.max("known").alias("known")).filter(~F.col("known")))
        return (tr.with_clean_symbol(new, self.rules).withColumnRenamed("symbol", "raw_symbol")
                .withColumnRenamed("_clean_symbol", "symbol"))

    def _movements(self, opening: DataFrame, legs: DataFrame) -> DataFrame:
        return pos.opening_and_trade_movements(opening, pos.adjust_legs(legs, self.ratios))

    def _month_balances(self, months: list[int], batch_id: int) -> DataFrame:
        """What every pair moved within ``months``, as of a batch."""
        touched = month_of(F.col("date")).isin(months)
        trades = self._stored("clean_trades", before=batch_id + 1).filter(touched)
        return pos.month_balances(self._movements(self.opening.filter(touched), tr.trade_legs(self._in_universe(trades))))

    def _balances(self) -> DataFrame:
        """What every pair moved by month: each month's latest snapshot, or its opening holdings."""
        snapshots = self._stored("balance_snapshots")
        if snapshots is None:
            return pos.month_balances(pos.opening_movements(self.opening))
        latest = {r.month: r.batch for r in snapshots.groupBy("month").agg(F.max("batch").alias("batch")).collect()}
        untouched = pos.month_balances(pos.opening_movements(
            self.opening.filter(~month_of(F.col("date")).isin(list(latest)))))
        is_latest = F.lit(False)
        for batch in sorted(set(latest.values())):
            is_latest |= (F.col("batch") == batch) & F.col("month").isin([m for m, b in latest.items() if b == batch])
        return snapshots.filter(is_latest).drop("batch").unionByName(untouched)

    # ------------------------------------------------------------- views

    def legs(self) -> DataFrame:
        stored = self._stored("legs")
        if stored is None:
            return self.spark.createDataFrame([], STORED_SCHEMAS["legs"])
        return stored.select(*tr.LEG_COLUMNS)

    def turnover(self) -> DataFrame:
        """Turnover per date and symbol: the per-batch figures added up."""
        stored = self._stored("turnover")
        if stored is None:
            return self.spark.createDataFrame([], STORED_SCHEMAS["turnover"])
        return (stored.groupBy("date", "symbol")
                .agg(F.sum("n_trades").alias("n_trades"), F.sum("shares").alias("shares"),
                     F.sum("value").cast(MONEY_SUM_TYPE).alias("value")))

    def positions(self) -> DataFrame:
        """Daily positions over the opening snapshot and every batch so far."""
        moves = self._movements(self.opening, self.legs())
        return pos.running_positions(pos.net_daily_movements(moves.repartition("accountId", "symbol")))

    def current_positions(self) -> DataFrame:
        """What every account holds as of the last batch, and its lowest balance so far.

        Share columns are rounded to 3 places.
        """
        return pos.current_positions(self._balances()).withColumns(
            {c: F.round(c, 3) for c in ("heldShares", "lowestShares")})

    def invalid_holdings(self) -> DataFrame:
        """Pairs whose balance ever goes below zero, to 3 places, as of the last batch."""
        return (self.current_positions().filter("lowestShares < 0")
                .select("accountId", "symbol", F.lit(1).alias("invalidHolding")))


# Spark skips files much older than the newest one seen, by default 7 days.
# Copies that keep their times and backfills are older, and must be read too.
MAX_FILE_AGE = "36500d"


def read_trade_file_stream(spark: SparkSession, landing: list[tuple[str, StructType]],
                           files_per_batch: int) -> DataFrame:
    """One stream over every landing folder, in the merged trade layout.

    Each folder holds daily files of one layout (its schema given), with the
    file name as a ``file_name=<name>`` partition. Files are taken oldest
    first, at most ``files_per_batch`` per folder and micro-batch.
    """
    streams = [conform_trades(spark.readStream.schema(schema)
                              .option("maxFilesPerTrigger", files_per_batch)
                              .option("latestFirst", "false")
                              .option("maxFileAge", MAX_FILE_AGE)
                              .parquet(folder), folder)
               for folder, schema in landing]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return merged


def run_trade_stream(stream: DataFrame, writer: TradeBatchWriter, checkpoint: str,
                     until_caught_up: bool = True) -> StreamingQuery:
    """Start the stream into ``writer``. With ``until_caught_up`` it processes
    every file present and stops; otherwise it keeps polling for new files.
    Restarting with the same ``checkpoint`` resumes after the last committed
    micro-batch."""
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: writer.write(df, batch_id))
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if until_caught_up else query.trigger(processingTime="1 minute")
    started = query.start()
    if until_caught_up:
        started.awaitTermination()
    return started
