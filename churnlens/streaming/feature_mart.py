"""Keep the feature mart current while transactions, logins and disputes stream in.

The mart cannot be a streaming aggregation: its window moves with the latest
transaction time, so every customer's values can change with any new row,
and exact distinct device counts are not supported on streams.  Instead:

* each event stream is written, micro-batch by micro-batch, into a staged
  Parquet table partitioned by event date (``foreachBatch``; a batch's
  folders are committed together in one manifest version, and a batch
  replayed after a failure finds itself committed and is skipped, so every
  row is counted exactly once);
* each batch also records its latest transaction time, so ``as_of`` is the
  maximum over a tiny table;
* with the rows, a batch stages what the features need of them, added up by
  account (or customer and device) and day;
* after every batch the mart is put together from these daily totals and
  published as a new version (readers switch atomically).  Only the day in
  which the window starts is read row by row.

A late row adds to the totals of its day and counts as soon as it is read, if
it falls inside the window.  A refresh reads no other rows again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.timecols import EVENT_DATE, TrailingWindow
from churnlens.plans import features as feat
from churnlens.sources.schemas import DISPUTES, SESSIONS, TXNS
from churnlens.sources.versioned import BatchSink, VersionedTables

EVENT_TABLES = {"txns": ("txn_time", TXNS), "sessions": ("login_time", SESSIONS), "disputes": ("created_time", DISPUTES)}
TOTALS = {"txns": feat.txn_totals, "sessions": feat.login_totals, "disputes": feat.dispute_totals}


class StreamingFeatureMart:
    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, accounts: DataFrame,
                 window_days: int = feat.WINDOW_DAYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customers = customers
        self.accounts = accounts
        self.window_days = window_days
        self.stage = BatchSink(spark, f"{self.root}/stage")
        self.published = VersionedTables(spark, f"{self.root}/mart")

    def stage_batch(self, batches: dict[str, DataFrame], batch_id: int) -> bool:
        """Stage one micro-batch of each event table, partitioned by event
        date, plus its latest transaction time; all committed together.
        Returns False when the batch was already staged (a replay)."""
        frames: dict[str, DataFrame] = {}
        for table, batch in batches.items():
            time_col, schema = EVENT_TABLES[table]
            rows = batch.select(*[f.name for f in schema.fields]).withColumn(EVENT_DATE, F.to_date(time_col))
            # REBALANCE by date: adaptive execution merges small dates into one file
            # each and splits a date that holds an outsized share of the rows.
            frames[table] = rows.hint("rebalance", EVENT_DATE)
            frames[f"{table}_daily"] = TOTALS[table](rows, EVENT_DATE).hint("rebalance", EVENT_DATE)
            if table == "txns":
                frames["anchors"] = batch.agg(F.max("txn_time").alias("max_time"))
        return self.stage.write(frames, batch_id, partition_by={t: EVENT_DATE for name in EVENT_TABLES for t in (name, f"{name}_daily")})

    def as_of(self) -> dt.datetime | None:
        anchors = self.stage.read("anchors")
        return None if anchors is None else anchors.agg(F.max("max_time")).first()[0]

    def _totals(self, table: str, window: TrailingWindow) -> DataFrame:
        """The window's totals: those of whole days, and of the rows of the day in which it starts."""
        time_col, schema = EVENT_TABLES[table]
        dated = T.StructType([*schema.fields, T.StructField(EVENT_DATE, T.DateType())])
        none = self.spark.createDataFrame([], dated)
        daily = TOTALS[table](none, EVENT_DATE)
        if window.start is None:
            return feat.merged_totals(daily.drop(EVENT_DATE))
        first = F.lit(window.start.date())
        edge = window.filter(self.stage.read(table, dated) or none, time_col).where(F.col(EVENT_DATE) == first)
        days = (self.stage.read(f"{table}_daily", daily.schema) or daily).where(F.col(EVENT_DATE) > first).drop(EVENT_DATE)
        return feat.merged_totals(days.unionByName(TOTALS[table](edge)))

    def refresh(self) -> int:
        """Put the mart together from what has been staged and publish it."""
        window = TrailingWindow(self.as_of(), self.window_days)
        joined = (self.customers.select("customer_id", "segment", "city")
                  .join(feat.txn_features(self._totals("txns", window), self.accounts), "customer_id", "left")
                  .join(feat.login_features(self._totals("sessions", window)), "customer_id", "left")
                  .join(feat.dispute_features(self._totals("disputes", window), self.accounts), "customer_id", "left"))
        mart = feat.mart_rows(joined, window)
        path = self.published.new_data_path("mart")
        mart.write.parquet(path)
        return self.published.commit({"mart": [(path, "parquet")]})

    def current(self) -> DataFrame:
        """The latest published mart."""
        return self.published.read("mart", feat.MART_SCHEMA)

    def start(self, streams: dict[str, DataFrame], checkpoint: str, **trigger) -> StreamingQuery:
        """Consume the event streams as one query; the mart is republished
        after each micro-batch.

        The streams are unioned into one envelope (a tag and one struct column
        per table), so a single writer stages the rows and refreshes the mart.
        """
        def envelope(table: str, df: DataFrame) -> DataFrame:
            cols = [F.lit(table).alias("_table")]
            for other, (_, schema) in EVENT_TABLES.items():
                value = F.struct(*[F.col(f.name) for f in schema.fields]) if other == table else \
                    F.lit(None).cast(T.StructType(schema.fields))
                cols.append(value.alias(other))
            return df.select(*cols)

        names = list(streams)
        unioned = envelope(names[0], streams[names[0]])
        for name in names[1:]:
            unioned = unioned.unionByName(envelope(name, streams[name]))

        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                parts = {t: batch.where(F.col("_table") == t).select(f"{t}.*") for t in EVENT_TABLES}
                self.stage_batch(parts, batch_id)
                self.refresh()
            finally:
                batch.unpersist()

        writer = unioned.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()


def event_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A file-source stream of one event table: Parquet files arriving in
    ``folder`` (only names matching ``file_glob`` when given)."""
    reader = spark.readStream.schema(EVENT_TABLES[table][1])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
