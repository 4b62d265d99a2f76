"""Serve scoring requests arriving as a stream.

Each micro-batch (``foreachBatch``) is handled as set-based DataFrame work:

1. repeated deliveries are dropped by keyed state: each request_id is
   remembered for ``REMEMBERED`` and then forgotten, so neither the state nor
   a look at earlier answers grows with the age of the stream;
2. newer features are taken up (``snapshot``) and the latest model of the experiment is looked up and swapped in, model and
   run id together, when a newer run has appeared (a failed load keeps the
   current model);
3. requests are validated, their ids exploded and joined to the mart scored
   by the current model (scored once per model, not once per request);
4. per request: status (invalid, not_found or ok), threshold used, distinct
   matched ids and unmatched positions;
5. write-back requests are applied to the score table in received_at order
   (ties by request_id): each gets its own, increasing ``created_at``, so the
   latest request wins for every customer.  A request that arrives in a later
   micro-batch than a newer one leaves the customers of the newer one alone.

Sink writes are keyed by the batch id: results, per-id scores and missing ids
of a batch are committed together (``BatchSink``), and the score-table append
is skipped when its batch part is already committed, so a batch replayed
after a failure is applied exactly once, and answered with the model that its
stored scores came from.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnlens.functions.timecols import ntz_literal
from churnlens.operators.ranking import running_totals
from churnlens.plans.requests import violations
from churnlens.plans.serving import NoModelError, resolve_threshold, write_time
from churnlens.plans.training import DEFAULT_THRESHOLD, class1_probability
from churnlens.sources.model_registry import LoadedModel, ModelRegistry, load_model, run_of_id
from churnlens.sources.schemas import SCORE_REQUESTS
from churnlens.sources.score_store import ScoreStore
from churnlens.sources.versioned import BatchSink

#: How long after its last delivery a request is still recognised, in milliseconds (seven days).
REMEMBERED = 7 * 24 * 3600 * 1000

RESULT_SCHEMA = ("request_id bigint, endpoint string, status string, threshold double, n_results bigint, "
                 "n_missing bigint, model_run_id string, batch_id bigint")


def first_deliveries(requests: DataFrame, remembered: int = REMEMBERED) -> DataFrame:
    """A stream of requests without repeated deliveries, within a micro-batch or since an earlier one."""
    def first(_, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = state.exists
        for rows in deliveries:
            if not known:
                yield rows.head(1)
            known = True
        state.update((True,))
        state.setTimeoutDuration(remembered)

    return requests.groupBy("request_id").applyInPandasWithState(
        first, requests.schema, "known boolean", "append", GroupStateTimeout.ProcessingTimeTimeout)


def start_with_state(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, **trigger) -> StreamingQuery:
    """Start a stream whose state expires by the clock.

    Expired state is dropped along with the next requests.  Batches for that
    alone would never end, and neither would a run that stops when all input
    is read.
    """
    conf, setting = stream.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(setting)
    conf.set(setting, "false")  # a query keeps the settings that it starts with
    try:
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        conf.set(setting, before)


#: Feature rows that the model in use can score, and the time they stand for.
Snapshot = Callable[[LoadedModel], tuple[DataFrame, dt.datetime | None]]


class RequestServer:
    def __init__(self, spark: SparkSession, root: str, registry: ModelRegistry, experiment: str,
                 mart: DataFrame, store: ScoreStore, as_of: dt.datetime | None,
                 model: LoadedModel | None = None, snapshot: Snapshot | None = None, default: float = DEFAULT_THRESHOLD):
        """``snapshot``, when given, is asked before each micro-batch for the
        features to serve; it returns the same DataFrame while nothing has
        changed.  ``default`` is the threshold of requests without one."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = registry
        self.experiment = experiment
        self.mart = mart
        self.store = store
        self.as_of = as_of
        self.model = model
        self.sinks = BatchSink(spark, f"{self.root}/sinks")
        self.snapshot = snapshot
        self.default = resolve_threshold(default)
        self._scored: tuple[tuple[str, DataFrame], DataFrame] | None = None

    # --- model ---------------------------------------------------------------
    def maybe_reload(self) -> None:
        latest = self.registry.latest(self.experiment)
        if latest is None or (self.model is not None and latest["run_id"] == self.model.run_id):
            return
        try:
            self.model = load_model(latest)
        except Exception:
            pass  # keep serving with the model in use

    def scored_mart(self) -> DataFrame:
        """customer_id, churn_proba for every mart row under the current model."""
        if self.model is None:
            raise RuntimeError("no model loaded")
        if self._scored is None or self._scored[0][0] != self.model.run_id or self._scored[0][1] is not self.mart:
            if self._scored is not None:
                self._scored[1].unpersist()
            scored = class1_probability(self.model.pipeline, self.mart.drop("churn_30d")).select(
                "customer_id", "churn_proba").persist(StorageLevel.MEMORY_AND_DISK)
            self._scored = ((self.model.run_id, self.mart), scored)
        return self._scored[1]

    # --- sinks ---------------------------------------------------------------
    def results(self) -> DataFrame:
        """One row per answered request."""
        done = self.sinks.read("results")
        if done is None:
            return self.spark.createDataFrame([], RESULT_SCHEMA).drop("batch_id")
        return done.select("request_id", "endpoint", "status", "threshold", "n_results", "n_missing",
                           "model_run_id")

    def scores(self) -> DataFrame | None:
        """Per-id results of the answered requests."""
        return self.sinks.read("scores")

    def missing(self) -> DataFrame | None:
        """Unmatched ids of the answered requests, with their list positions."""
        return self.sinks.read("missing")

    # --- one micro-batch -----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.sinks.committed(batch_id):
            return  # a replay of a batch whose answers are already published
        stored_run = self.store.run_of(self._part(batch_id))
        if stored_run is None:
            self.maybe_reload()
        elif self.model is None or self.model.run_id != stored_run:
            self.model = load_model(run_of_id(self.registry, stored_run))
        if self.model is None:
            raise NoModelError(f"{self.experiment} has no model to serve")
        if self.snapshot is not None:
            self.mart, self.as_of = self.snapshot(self.model)
        reqs = batch.withColumn("reasons", violations(F.col("customer_ids"), F.col("threshold"), F.col("endpoint")))
        reqs = reqs.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._answer(reqs, batch_id, stored_run)
        finally:
            reqs.unpersist()

    def _answer(self, reqs: DataFrame, batch_id: int, stored_run: str | None) -> None:
        run_id = self.model.run_id
        valid = reqs.where(F.size("reasons") == 0)
        positions = valid.select("request_id", "endpoint", "received_at", "threshold",
                                 F.posexplode("customer_ids").alias("position", "customer_id"))
        looked_up = positions.join(self.scored_mart(), "customer_id", "left")
        looked_up = looked_up.persist(StorageLevel.MEMORY_AND_DISK)
        per_request = looked_up.groupBy("request_id").agg(
            F.count_distinct(F.when(F.col("churn_proba").isNotNull(), F.col("customer_id"))).alias("n_results"),
            F.count_if(F.col("churn_proba").isNull()).alias("n_missing"))
        answered = reqs.join(per_request, "request_id", "left")
        ok = (F.size("reasons") == 0) & (F.col("n_results") > 0)
        status = (F.when(F.size("reasons") > 0, F.lit("invalid"))
                  .when(F.col("n_results") > 0, F.lit("ok")).otherwise(F.lit("not_found")))
        results = answered.select(
            "request_id", "endpoint", status.alias("status"),
            F.when(ok, F.coalesce(F.col("threshold"), F.lit(self.default))).alias("threshold"),
            F.when(F.size("reasons") > 0, F.lit(0)).otherwise(F.coalesce("n_results", F.lit(0))).cast("bigint")
            .alias("n_results"),
            F.when(F.size("reasons") > 0, F.lit(0)).otherwise(F.coalesce("n_missing", F.lit(0))).cast("bigint")
            .alias("n_missing"),
            F.when(ok, F.lit(run_id)).alias("model_run_id"),
            F.lit(batch_id).cast("bigint").alias("batch_id"))

        threshold = F.coalesce(F.col("threshold"), F.lit(self.default))
        scores = (looked_up.where(F.col("churn_proba").isNotNull())
                  .select("request_id", "endpoint", "received_at", "customer_id", "churn_proba",
                          threshold.alias("threshold"),
                          (F.col("churn_proba") >= threshold).cast("int").alias("churn_pred"),
                          F.lit(run_id).alias("model_run_id"))
                  .dropDuplicates(["request_id", "customer_id"]))
        missing = looked_up.where(F.col("churn_proba").isNull()).select(
            "request_id", F.col("position").cast("int").alias("position"), "customer_id")
        if stored_run is None:
            self._write_back(scores.where(F.col("endpoint") == "writeback"), batch_id)
        # Committed last and together: this is what marks the requests as answered.
        self.sinks.write({"results": results, "scores": scores, "missing": missing}, batch_id)
        looked_up.unpersist()

    def _write_back(self, rows: DataFrame, batch_id: int) -> None:
        first = rows.agg(F.min("received_at")).first()[0]
        if first is None:
            return  # no write-back in this batch
        if self.as_of is None:
            raise RuntimeError("as_of is null: there are no transactions; nothing written")
        rows = self._without_superseded(rows, first)
        requests = rows.select("request_id", "received_at").distinct().select(
            "request_id", F.unix_micros(F.col("received_at").cast("timestamp")).alias("at"), F.lit(1).alias("seq"))
        order = running_totals(requests, "at", ["seq"], tiebreak=["request_id"], prefix="up_to_").select(
            "request_id", F.col("up_to_seq").alias("seq"))
        base = write_time(self.store)
        stamped = rows.join(order.select("request_id", "seq"), "request_id").select(
            "customer_id", ntz_literal(self.as_of).alias("as_of"), "model_run_id", "churn_proba", "churn_pred",
            "threshold", F.timestamp_add("MICROSECOND", F.col("seq") - 1, ntz_literal(base)).alias("created_at"))
        stamped = stamped.persist(StorageLevel.MEMORY_AND_DISK)
        if not stamped.isEmpty():
            self.store.append(stamped, part=self._part(batch_id))
        stamped.unpersist()

    def _without_superseded(self, rows: DataFrame, first: dt.datetime) -> DataFrame:
        """``rows`` without customers that an earlier batch wrote for a newer request.

        Only answers to requests received since ``first``, the oldest of this batch, can be newer.
        """
        done = self.scores()
        if done is None:
            return rows
        newest = (done.where((F.col("endpoint") == "writeback") & (F.col("received_at") >= ntz_literal(first)))
                  .groupBy("customer_id").agg(F.max(F.struct("received_at", "request_id")).alias("_newest")))
        own = F.struct("received_at", "request_id")
        return (rows.join(newest, "customer_id", "left")
                .where(F.col("_newest").isNull() | (own > F.col("_newest"))).drop("_newest"))

    @staticmethod
    def _part(batch_id: int) -> str:
        return f"stream-batch-{batch_id}"

    def start(self, requests: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        return start_with_state(first_deliveries(requests), self.process, checkpoint, **trigger)


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """A file-source stream of scoring requests (Parquet files arriving in ``folder``)."""
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
