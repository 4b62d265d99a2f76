"""Training-run registry and saved models.

Runs are rows of the run table (run_id, experiment, start_time, end_time,
status, params, metrics, model_path), kept in a versioned table under the
registry root; fitted pipelines are saved with ``PipelineModel.save`` under
``<root>/models/<experiment>/<run_id>``.  A run row is appended only after
its model has been saved, so the latest finished run always has a model.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from churnlens.sources.schemas import MODEL_RUNS

TABLE = "model_runs"
STANDARD_VIEW = "standard"  # the feature view of runs that name none


@dataclass(frozen=True)
class LoadedModel:
    """A fitted scoring pipeline together with the run that produced it.

    Model and run id travel together, so a score can never be stamped with
    the id of another model.
    """

    run_id: str
    experiment: str
    model_path: str
    pipeline: PipelineModel
    #: Name of the feature view that the model takes its inputs from.
    feature_view: str = STANDARD_VIEW


def resolve_path(model_path: str, base: str | None) -> str:
    if base and "://" not in model_path and not model_path.startswith("/"):
        return f"{base.rstrip('/')}/{model_path}"
    return model_path


# Saved models are never overwritten (each run has its own folder), so a
# pipeline loaded once in this process can be reused for its path.
_LOADED: dict[str, PipelineModel] = {}


def load_model(run: Row, base: str | None = None) -> LoadedModel:
    """Load the pipeline of a run; raises when the run has no loadable model."""
    if run["model_path"] is None:
        raise FileNotFoundError(f"run {run['run_id']} saved no model")
    path = resolve_path(run["model_path"], base)
    if path not in _LOADED:
        _LOADED[path] = PipelineModel.load(path)
    params = {p["key"]: p["value"] for p in run["params"] or []}
    return LoadedModel(run["run_id"], run["experiment"], run["model_path"], _LOADED[path], params.get("feature_view", STANDARD_VIEW))


def utc_now() -> dt.datetime:
    """Wall-clock time in UTC without a zone, microsecond precision."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
