"""Train classifiers of several kinds on several feature views and put the best one into service."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.plans import history, training
from churnlens.plans.features import BankTables
from churnlens.plans.training import LABEL, PROBA
from churnlens.plans.views import FEATURE_VIEWS, PART_OF, rows_of_part
from churnlens.session import cut_lineage
from churnlens.sources.model_registry import ModelRegistry, utc_now


def _labelled(tables: BankTables, step: int) -> dict[str, DataFrame]:
    """Each view's rows at the anchor ``step`` windows back, with the inactivity that followed.

    A view that is part of another is not built again: it takes its columns from the stored rows.
    """
    views = {}
    for view in (v for v in FEATURE_VIEWS if v not in PART_OF):
        rows = cut_lineage(history.feature_mart_history(tables, [step], view=FEATURE_VIEWS[view]).withColumnRenamed(history.LABEL, LABEL))
        if {r[0] for r in rows.select(LABEL).distinct().collect()} != {0, 1}:
            raise ValueError(f"the anchor {step} windows back needs customers of both classes")
        views[view] = rows
    return views | {view: rows_of_part(view, views[whole], tables) for view, whole in PART_OF.items()}


def select_churn_model(tables: BankTables, registry: ModelRegistry, experiment: str) -> DataFrame:
    """Compare every kind of model on every view, one month later than it was trained on.

    Returns each candidate's probabilities for the later month.  The one with
    the highest average precision (ties: the first by model, then view)
    becomes the latest run of ``experiment``, which scoring serves; the others
    are recorded under ``<experiment>_candidates``.
    """
    candidates = []
    pasts, laters = _labelled(tables, 2), _labelled(tables, 1)
    for view in FEATURE_VIEWS:
        past, later = pasts[view], laters[view]
        for kind, fit in training.CLASSIFIERS.items():
            start, model = utc_now(), fit(past)
            judged = cut_lineage(training.class1_probability(model, later).select("customer_id", LABEL, PROBA))
            candidates.append((kind, view, start, model, training.evaluate(judged), judged))
    best = min(candidates, key=lambda c: (-c[4]["pr_auc"], c[0], c[1]))
    for kind, view, start, model, scores, _ in candidates:
        chosen = (kind, view) == best[:2]
        training.save_run(registry, experiment if chosen else f"{experiment}_candidates", model, start, scores, kind, view)
    return reduce(DataFrame.unionByName, [judged.select(
        F.lit(kind).alias("model"), F.lit(view).alias("feature_view"), "customer_id", F.col(LABEL).alias(history.LABEL), PROBA,
        F.lit((kind, view) == best[:2]).alias("selected")) for kind, view, *_, judged in candidates])
