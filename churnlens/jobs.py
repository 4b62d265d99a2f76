"""Runnable jobs: each takes a Spark session and a data folder.

A data folder holds one Parquet dataset per table (``customers.parquet``,
``accounts.parquet``, ``txns.parquet`` ...).  Every job reads whole tables
from it, builds a lazy DataFrame plan and returns the result; jobs that write
(models, score tables, exports, streams) write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics, quality, sampling
from churnlens.plans import (
    features as feat,
    history,
    monitoring,
    requests,
    runs,
    scores,
    selection,
    serving,
    training,
    validation,
    sizing,
)
from churnlens.plans.cycles import MonthlyCycles
from churnlens.plans.views import FEATURE_VIEWS
from churnlens.session import cut_lineage, new_job_folder, stable_folder
from churnlens.sources import quarantine, warehouse as wh
from churnlens.sources.csv_io import export_tables_csv as export
from churnlens.sources.model_registry import load_model, LoadedModel, ModelRegistry, reload_model as reload
from churnlens.sources.schemas import BASE_TABLES
from churnlens.sources.score_store import ScoreStore
from churnlens.sources.tables import read_base_tables, read_table, stream_source, table_path
from churnlens.streaming.feature_mart import event_stream, StreamingFeatureMart
from churnlens.streaming.score_requests import request_stream, RequestServer


def bank_tables(spark: SparkSession, data_dir: str) -> feat.BankTables:
    return feat.BankTables(*(read_table(spark, data_dir, n)
                             for n in ("customers", "accounts", "txns", "sessions", "disputes")))


# --- features -------------------------------------------------------------

def as_of_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest transaction time, which anchors every 30-day window."""
    return feat.as_of_anchor(read_table(spark, data_dir, "txns"))


def build_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer 30-day feature mart, published as ``customer_feature_mart_30d``."""
    return feat.build_feature_mart(bank_tables(spark, data_dir), view_name="customer_feature_mart_30d")


def txn_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, accounts = read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "accounts")
    return feat.txn_window_features(txns, accounts, feat.trailing_window(txns))


def session_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_table(spark, data_dir, "txns")
    return feat.session_window_features(read_table(spark, data_dir, "sessions"), feat.trailing_window(txns))


def dispute_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_table(spark, data_dir, "txns")
    return feat.dispute_window_features(read_table(spark, data_dir, "disputes"),
                                        read_table(spark, data_dir, "accounts"), feat.trailing_window(txns))


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = bank_tables(spark, data_dir)
    return feat.recency_features(tables, feat.trailing_window(tables.txns))


def churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = bank_tables(spark, data_dir)
    return feat.churn_label(tables, feat.trailing_window(tables.txns))


def churn_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.churn_label_counts(feat.build_feature_mart(bank_tables(spark, data_dir)))


def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_transactions(read_table(spark, data_dir, "txns"), read_table(spark, data_dir, "accounts"))


def customer_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.customer_disputes(read_table(spark, data_dir, "disputes"), read_table(spark, data_dir, "accounts"))


def mart_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.mart_input_coverage(bank_tables(spark, data_dir))


# --- load checks ----------------------------------------------------------

def _base(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_base_tables(spark, data_dir)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or repeated key values of each base table."""
    return quality.duplicate_keys(_base(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required column of the base tables."""
    return quality.null_violations(_base(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose reference names no parent row."""
    return quality.orphan_rows(_base(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per base table and rule: the basis for accepting a load."""
    return quality.validation_report(_base(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_counts(_base(spark, data_dir))


def sample_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.sample_keys(read_table(spark, data_dir, "customers"), "customer_id")


# --- score table and its reports -----------------------------------------

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.current_scores(read_table(spark, data_dir, "score_log"))


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed score table: per customer, its latest write."""
    return _current(spark, data_dir)


def recent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.recent_scores(_current(spark, data_dir))


def score_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_merge_history(read_table(spark, data_dir, "score_log"))


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_changes(read_table(spark, data_dir, "score_log"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_drift(read_table(spark, data_dir, "score_log"))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.segment_risk(_current(spark, data_dir), read_table(spark, data_dir, "customers"))


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.outreach_list(_current(spark, data_dir), read_table(spark, data_dir, "customers"))


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.threshold_impact(_current(spark, data_dir))


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.score_audit(_current(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def run_score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.run_score_coverage(_current(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.score_percentiles(_current(spark, data_dir), read_table(spark, data_dir, "customers"))


# --- run registry ---------------------------------------------------------

def latest_model_run(spark: SparkSession, data_dir: str, experiment: str | None = None) -> DataFrame:
    """Each experiment's latest run, the one whose model scoring loads.

    Asking for one ``experiment`` raises ``LookupError`` when it has no runs.
    """
    table = read_table(spark, data_dir, "model_runs")
    if experiment is None:
        return runs.latest_runs(table)
    latest = runs.latest_run(table, experiment)
    if latest.isEmpty():
        raise LookupError(f"{experiment} has no runs")
    return latest


def experiment_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.experiment_run_history(read_table(spark, data_dir, "model_runs"))


# --- evaluation of stored scores ------------------------------------------

def _scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores joined to the mart label on customer_id."""
    mart = feat.build_feature_mart(bank_tables(spark, data_dir))
    cur = scores.current_scores(read_table(spark, data_dir, "score_log"))
    return cur.join(mart.select("customer_id", "churn_30d"), "customer_id").select("churn_proba", "churn_30d")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored_pairs(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_scored_pairs(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.precision_recall_f1(_scored_pairs(spark, data_dir), 0.5)


# --- sampling ---------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows split 80/20 into train and test, stratified by label, seed 42."""
    mart = cut_lineage(feat.build_feature_mart(bank_tables(spark, data_dir)).select("customer_id", "churn_30d"))
    return sampling.stratified_split(mart, "churn_30d", "customer_id", test_fraction=0.2, seed=42)


def exact_fraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 1% of transaction rows, copies of a row being separate items;
    the sample does not depend on how the table is stored."""
    return sampling.exact_fraction_sample(sampling.numbered_rows(read_table(spark, data_dir, "txns")), 0.01,
                                          ["_row", "_copy"], seed=42)


def weighted_key_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many account ids as there are accounts, drawn with replacement in
    proportion to each account's transaction rows."""
    accounts = read_table(spark, data_dir, "accounts")
    txns = read_table(spark, data_dir, "txns")
    per_account = txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("weight"))
    weights = per_account.join(accounts.select("account_id").distinct(), "account_id")
    return sampling.weighted_key_draw(spark, weights, "account_id", "weight", accounts.count(), seed=42)


# --- model: encoding, fit, training and the run registry -------------------

DEFAULT_EXPERIMENT = "churn_logreg"


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.build_feature_mart(bank_tables(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and the model input vector (one-hot segment, city; ten numerics)."""
    return training.encode_features(_mart(spark, data_dir))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the penalised logistic regression fitted on all mart rows."""
    mart = cut_lineage(_mart(spark, data_dir))
    _, encoder, fit = training.fit_churn_model(mart)
    return training.coefficient_table(spark, encoder, fit)


def apply_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart row scored with the model fitted on all mart rows, decision at 0.5."""
    mart = cut_lineage(_mart(spark, data_dir))
    model, _, _ = training.fit_churn_model(mart)
    return training.apply_model(model, mart, 0.5)


def model_registry(spark: SparkSession, data_dir: str):
    """The run registry kept for a data folder under the checkpoint root."""

    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:16]
    return ModelRegistry(spark, stable_folder(spark, "registry", digest))


def train_churn_model(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT, feature_view: str = "standard") -> DataFrame:
    """Train, evaluate on a stratified holdout, save the model and record the run."""
    mart, _ = _requested_mart(spark, data_dir, None, feature_view)
    return training.train_churn_model(spark, mart, model_registry(spark, data_dir), experiment, feature_view=feature_view)


def select_churn_model(spark: SparkSession, data_dir: str, experiment: str = "churn_selection") -> DataFrame:
    """Train several kinds of model on several feature views, compare them on a later month and put the best into service."""
    return selection.select_churn_model(bank_tables(spark, data_dir), model_registry(spark, data_dir), experiment)


def serving_model(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT):
    """The latest model of the experiment; raises ``NoModelError`` when it has no runs."""
    run = model_registry(spark, data_dir).latest(experiment)
    if run is None:
        raise serving.NoModelError(f"{experiment} has no runs: train a model first")
    return load_model(run)


def reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each experiment of the registered runs, (re)load its latest model,
    starting with none loaded; a failed load keeps the model in use."""
    runs = read_table(spark, data_dir, "model_runs")
    experiments = sorted(r[0] for r in runs.select("experiment").distinct().collect())
    rows = [reload(runs, e, None, base=data_dir)[1] for e in experiments]
    return spark.createDataFrame(
        [(r["experiment"], r["loaded_run_id"], r["model_path"], r["reloaded"], r["error"]) for r in rows],
        "experiment string, loaded_run_id string, model_path string, reloaded boolean, error string")


# --- scoring ----------------------------------------------------------------

def _requested_mart(spark: SparkSession, data_dir: str, customer_ids, feature_view: str) -> tuple[DataFrame, feat.TrailingWindow]:
    """The ids' rows of a feature view (all when None), built from their own events only, and the window."""
    tables = bank_tables(spark, data_dir)
    window = feat.trailing_window(tables.txns)
    if customer_ids is not None:
        tables = feat.tables_of_customers(tables, serving.distinct_ids(spark, customer_ids))
    return FEATURE_VIEWS[feature_view](tables, window), window


def score_customer(spark: SparkSession, data_dir: str, customer_id: str, threshold: float | None = None,
                   experiment: str = DEFAULT_EXPERIMENT, default: float = training.DEFAULT_THRESHOLD) -> DataFrame:
    """Score one customer with the latest model, whatever its kind and feature view.

    ``default`` is the threshold of requests that name none.
    """
    model = serving_model(spark, data_dir, experiment)
    return serving.score_customer(model, _requested_mart(spark, data_dir, [str(customer_id)], model.feature_view)[0],
                                  customer_id, threshold, default)


def score_batch(spark: SparkSession, data_dir: str, customer_ids, threshold: float | None = None,
                experiment: str = DEFAULT_EXPERIMENT, default: float = training.DEFAULT_THRESHOLD):
    """Score a list of customers with the latest model; returns a BatchResult
    (results and the unmatched ids in request order)."""
    model = serving_model(spark, data_dir, experiment)
    return serving.score_batch(model, _requested_mart(spark, data_dir, customer_ids, model.feature_view)[0], customer_ids, threshold, default)


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart customer scored with the latest model at the default threshold."""
    return score_batch(spark, data_dir, None).results


def score_writeback(spark: SparkSession, data_dir: str, customer_ids, threshold: float | None = None,
                    store_root: str | None = None, experiment: str = DEFAULT_EXPERIMENT, default: float = training.DEFAULT_THRESHOLD):
    """Score the ids and upsert them into a score table that starts from the
    folder's score log; returns (table after the write, status)."""
    model = serving_model(spark, data_dir, experiment)
    mart, window = _requested_mart(spark, data_dir, customer_ids, model.feature_view)
    store = ScoreStore(spark, store_root or new_job_folder(spark, "scores"), [table_path(data_dir, "score_log")])
    return serving.score_writeback(model, mart, customer_ids, store, window.as_of, threshold, default)


def rescore_all_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh: rebuild the mart, score every customer at 0.5 and
    upsert all scores in one write; returns the score table after it."""
    table, _ = score_writeback(spark, data_dir, None, 0.5)
    return table


# --- scoring requests as data ---------------------------------------------

def request_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_feature_rows(read_table(spark, data_dir, "score_requests"), _mart(spark, data_dir))


def missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.missing_ids(read_table(spark, data_dir, "score_requests"), _mart(spark, data_dir))


def invalid_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.invalid_score_requests(read_table(spark, data_dir, "score_requests"))


# --- loading and exchange ---------------------------------------------------

def load_base_tables(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Append the folder's five base tables to a warehouse, all or nothing.

    Returns rows read and violations per table; raises ``LoadRejected`` when
    a row breaks a check.  Without ``warehouse_root`` the tables go to the
    folder "warehouse" that all jobs share.
    """
    return wh.load_base_tables(spark, data_dir, warehouse_root or stable_folder(spark, "warehouse"))


def refresh_base_tables(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace a warehouse's base tables by the folder's, all or nothing; as ``load_base_tables``."""
    return wh.refresh_base_tables(spark, data_dir, warehouse_root or stable_folder(spark, "warehouse"))


def load_with_quarantine(spark: SparkSession, data_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace a warehouse's base tables by the folder's good rows and set the others aside, with their reasons."""
    return quarantine.load_with_quarantine(spark, data_dir, warehouse_root or stable_folder(spark, "warehouse"))


def export_tables_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the five base tables as headed CSV, one folder per table."""
    out_root = out_root or new_job_folder(spark, "export")
    written = export(_base(spark, data_dir), {n: t.schema for n, t in BASE_TABLES.items()}, out_root)
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


# --- streams ------------------------------------------------------------------

#: Files of a stream that one micro-batch reads, at most.
FILES_PER_BATCH = 256


def stream_feature_mart(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Consume the folder's transactions, logins and disputes as streams, at
    most ``max_files`` files of each in a micro-batch, and return the feature
    mart published after the last one."""
    root = root or new_job_folder(spark, "stream-mart")
    mart = StreamingFeatureMart(spark, root, read_table(spark, data_dir, "customers"),
                                read_table(spark, data_dir, "accounts"))
    streams = {}
    for t in ("txns", "sessions", "disputes"):
        folder, pattern = stream_source(spark, data_dir, t)
        streams[t] = event_stream(spark, folder, t, file_glob=pattern, max_files=max_files)
    query = mart.start(streams, f"{root}/checkpoint", availableNow=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return mart.current()


def stream_score_requests(spark: SparkSession, data_dir: str, root: str | None = None,
                          experiment: str = DEFAULT_EXPERIMENT, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Serve the folder's scoring requests as a stream against the latest
    model, applying write-backs to a score table that starts from the
    folder's score log; returns one result row per distinct request."""
    root = root or new_job_folder(spark, "stream-requests")
    model = serving_model(spark, data_dir, experiment)
    latest: dict = {}

    def snapshot(model: LoadedModel):
        """The model's feature view, built again when files of the folder have come or gone."""
        tables = bank_tables(spark, data_dir)
        files = (model.feature_view, *(sorted(t.inputFiles()) for t in vars(tables).values()))
        if latest.get("files") != files:
            window = feat.trailing_window(tables.txns)
            latest.update(files=files, mart=cut_lineage(FEATURE_VIEWS[model.feature_view](tables, window)), as_of=window.as_of)
        return latest["mart"], latest["as_of"]

    mart, as_of = snapshot(model)
    store = ScoreStore(spark, f"{root}/scores", [table_path(data_dir, "score_log")])
    server = RequestServer(spark, root, model_registry(spark, data_dir), experiment, mart, store, as_of, model, snapshot)
    folder, pattern = stream_source(spark, data_dir, "score_requests")
    query = server.start(request_stream(spark, folder, pattern, max_files), f"{root}/checkpoint", availableNow=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return server.results()


# --- further reports ------------------------------------------------------------

def enum_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of the enumerated columns, their row counts and whether canonical."""
    return validation.enum_value_profile(_base(spark, data_dir))


def label_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactive-customer share of the feature mart per segment."""
    return feat.label_rate_by_segment(_mart(spark, data_dir))


def build_feature_mart_from_warehouse(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The feature mart over a warehouse's published base tables; the window
    bound prunes the date partitions of the event tables."""
    tables = wh.Warehouse(spark, warehouse_root).read_all(with_event_date=True)
    return feat.build_feature_mart(feat.BankTables(*(tables[n] for n in
                                                     ("customers", "accounts", "txns", "sessions", "disputes"))))


def forward_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity in the last 30 days of the data, a label that features known before them can predict."""
    return feat.forward_churn_label(bank_tables(spark, data_dir))


def request_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scoring requests arrive and how often they are delivered again, per endpoint."""
    return sizing.request_delivery_lag(read_table(spark, data_dir, "score_requests"))


def hot_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and customers with at least 1% of the transactions, logins or disputes."""
    return sizing.hot_account_report(*(read_table(spark, data_dir, t) for t in ("accounts", "txns", "sessions", "disputes")))


# --- looking back and ahead -------------------------------------------------------

def feature_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature mart every 30 days back, each row with the inactivity that followed."""
    return history.feature_mart_history(bank_tables(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the distribution of each feature moved in the last 30 days."""
    tables = bank_tables(spark, data_dir)
    return history.feature_drift(history.feature_mart_history(tables, [1]), history.feature_mart_history(tables, [0]))


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past write-back of scores against what its customers did in the next 30 days."""
    return history.score_backtest(read_table(spark, data_dir, "score_log"), bank_tables(spark, data_dir))


def forecast_churn(spark: SparkSession, data_dir: str, experiment: str = "churn_forecast", threshold: float = 0.5) -> DataFrame:
    """Who will be inactive in the next 30 days, by a model trained on the last 30."""
    tables = bank_tables(spark, data_dir)
    past, now = (history.feature_mart_history(tables, [k]) for k in (1, 0))
    return training.forecast_churn(spark, past, now.drop(history.LABEL), history.LABEL, model_registry(spark, data_dir), experiment, threshold)


def monthly_churn_cycles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the folder's good rows month by month; after each month train on all that is loaded and score everyone.

    Calling it again with the same ``root`` goes on where a stopped run ended.
    """
    return MonthlyCycles(spark, root or new_job_folder(spark, "cycles")).run(data_dir)
