"""Quality filter: what a text says, weighed with what is known of its host and path.

A document classifier gives each text log odds of being bad (low quality or
toxic).  Every host's share of bad documents is estimated from all its
documents and shrunk towards the global share, every path's towards its
host's, the more the fewer documents there are.  A document's posterior odds
are its own odds, moved from the global prior to that of its path.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from churnlens.llm.batches import add_columns, slices

#: Hashed features: words, word endings, and bands of what the words are like.
FEATURES = 1 << 18
BARE, SIGNS = re.compile(rb"^[!-/:-@\[-`{-~]+$"), re.compile(rb"[!-/:-@\[-`{-~]{2}$")
#: Labelled documents that the classifier is fitted on, at most; those with the smallest hash of doc_id.
FIT_ON = 8_000
#: Step size of the fit, and its pull of all weights to zero.
RATE, PULL = 0.5, 1e-4
#: Documents that a prior counts for against a host's or path's own.
WEIGHT = 50.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) pairs without repeats, by row."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    sizes = pc.list_value_length(words).to_numpy()
    row = np.repeat(np.arange(len(texts)), sizes)
    coded = words.flatten().dictionary_encode()
    code, names = coded.indices.to_numpy(), [w.encode() for w in coded.dictionary.to_pylist()]
    word = np.array([zlib.crc32(w) for w in names], np.int64)
    ending = np.array([zlib.crc32(b"\n" + w[-3:]) for w in names], np.int64)
    size = np.array([len(w) for w in names], np.int64)
    if not len(names):
        return row, row
    pairs = np.unique((row << 32) | code)
    at, code = pairs >> 32, pairs & 0xFFFFFFFF
    n, code_of = len(texts), coded.indices.to_numpy()
    count = np.maximum(np.bincount(row, minlength=n), 1)
    # Tenths of the words that are new, repeat the one before, hold no letter or digit, or end in two signs; mean length.
    bare, signs = (np.array([bool(p.search(w)) for w in names]) for p in (BARE, SIGNS))
    again = np.concatenate([[False], (code_of[1:] == code_of[:-1]) & (row[1:] == row[:-1])])
    shares = [np.bincount(at, minlength=n) // np.maximum(count // 10, 1), *(-(-10 * np.bincount(row, x, n).astype(np.int64) // count) for x in (again, bare[code_of], signs[code_of])),
              np.bincount(row, size[code_of], n).astype(np.int64) // count]
    bands = [(np.arange(n) << 32) | 32 * i + np.minimum(x, 31) for i, x in enumerate(shares)]
    found = np.unique(np.concatenate([(at << 32) | word[code] % FEATURES, (at << 32) | ending[code] % FEATURES, *bands]))
    return found >> 32, found & 0xFFFFFFFF


def log_odds(weights: np.ndarray, row: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    """Sum of the features' weights over the root of their number, plus the bias (the last weight)."""
    size = np.maximum(np.bincount(row, minlength=n), 1)
    return np.bincount(row, weights[feature], n) / np.sqrt(size) + weights[-1]


def fit(docs: DataFrame, labels: DataFrame, steps: int = 60) -> np.ndarray:
    """Logistic regression weights from at most FIT_ON labelled documents.

    Labels that are null count as good; without both kinds the weights are
    zero but for the share of bad ones.
    """
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    chosen = (labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(bad.cast("double")).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ON))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                row, feature = features(part.column("text"))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("bad"), pa.ListArray.from_arrays(ends, feature.astype(np.int32))], names=["bad", "found"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "bad").mapInArrow(run, "bad double, found array<int>").toArrow()
    found = rows.column("found").combine_chunks()
    size = pc.list_value_length(found).to_numpy()
    return logistic_weights(rows.column("bad").to_numpy(), np.repeat(np.arange(len(size)), size), found.flatten().to_numpy(), steps)


def logistic_weights(y: np.ndarray, row: np.ndarray, feature: np.ndarray, steps: int) -> np.ndarray:
    """Weights and bias that ``log_odds`` takes, by full gradient steps (Adagrad)."""
    weights, n = np.zeros(FEATURES + 1), len(y)
    if not n:
        return weights
    mean = np.clip(y.mean(), 1 / (n + 2), 1 - 1 / (n + 2))
    weights[-1] = np.log(mean / (1 - mean))
    if 0 < y.sum() < n:
        seen, feature = np.unique(feature, return_inverse=True)
        scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=n), 1))
        # A feature counts as much as its log odds among bad and good documents say.
        hits, bad = np.bincount(feature), np.bincount(feature, y[row])
        ratio = np.log((bad + 1) / (y.sum() + 2)) - np.log((hits - bad + 1) / (n - y.sum() + 2))
        w, grown = np.append(np.zeros(len(seen)), weights[-1]), np.full(len(seen) + 1, 1e-8)
        for _ in range(steps):
            gap = 1 / (1 + np.exp(-(np.bincount(row, (w[:-1] * ratio)[feature], n) * scale + w[-1]))) - y
            slope = np.append(ratio * np.bincount(feature, (gap * scale)[row], len(seen)), gap.sum()) / n + PULL * w
            grown += slope * slope
            w -= RATE * slope / np.sqrt(grown)
        weights[seen], weights[-1] = w[:-1] * ratio, w[-1]
    return weights


def with_evidence(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``: the classifier's log odds that the text is bad (null text: as an empty one)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    return add_columns(docs, text, [StructField("evidence", DoubleType())],
                       lambda texts: [pa.array(log_odds(shared.value, *features(texts), len(texts)))])


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_priors(scored: DataFrame, host: str, path: str) -> DataFrame:
    """(host, path, prior, overall): the shrunk share of bad documents of every host and path.

    Sums are built up before rows are shuffled, so a host with most of the
    documents costs no more than another.
    """
    sums = scored.groupBy(F.col(host).alias("host"), F.col(path).alias("path")).agg(
        F.sum(1 / (1 + F.exp(-F.col("evidence")))).alias("bad"), F.count("*").alias("n"))
    overall = sums.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("overall"))
    hosts = sums.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("n").alias("host_n")).join(F.broadcast(overall))
    of_host = (F.col("host_bad") + WEIGHT * F.col("overall")) / (F.col("host_n") + WEIGHT)
    of_path = (F.col("bad") + WEIGHT * F.col("host_share")) / (F.col("n") + WEIGHT)
    hosts = hosts.select(F.col("host").alias("h"), "overall", of_host.alias("host_share"))
    return sums.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select("host", "path", of_path.alias("prior"), "overall")


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with ``site_prior`` and ``bad_probability``.  Null hosts and paths are sites of their own.

    The texts are judged twice, once for the sites' shares and once for the
    result, rather than shuffled.
    """
    clean = docs.drop("evidence", "site_prior", "bad_probability")
    weights = fit(docs, labels)
    scored = with_evidence(clean, weights)
    priors = site_priors(with_evidence(docs.select(host, path, "text"), weights), host, path)
    posterior = F.col("evidence") + _odds(F.col("prior")) - _odds(F.col("overall"))
    same_site = F.col(f"d.{host}").eqNullSafe(F.col("p.host")) & F.col(f"d.{path}").eqNullSafe(F.col("p.path"))
    return (scored.alias("d").join(priors.alias("p"), same_site)
            .select("d.*", F.col("p.prior").alias("site_prior"), (1 / (1 + F.exp(-posterior))).alias("bad_probability"))
            .drop("evidence"))


def good_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose ``bad_probability`` is under ``limit``, with the columns of ``with_quality``."""
    return with_quality(docs, labels).where(F.col("bad_probability") < limit)
