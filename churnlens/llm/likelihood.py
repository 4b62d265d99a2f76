"""Log-likelihood of whole documents under a recurrent model with corpus word counts.

Word counts are taken over all training documents.  The most frequent words
are the network's own; every other word is predicted as its group (by its first
letters) and then, within the group, by its count.
"""

from __future__ import annotations

import copy
import zlib
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.batches import slices, stored
from churnlens.llm.recurrent import Network

#: Words that the network tells apart, the document's end first, and groups of the other words; classes of MEMBERS of them.
WORDS, GROUPS, MEMBERS = 1024, 64, 32
#: Words whose counts every task holds, at most; the counts of rarer ones are joined.
HELD = 200_000
#: One document in so many is learned from in the first round, the others in the second.
FIRST_ROUND = 4
#: While learning, longer documents are cut into pieces of so many words, which run side by side.
PIECE = 8_000


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-cased words of the texts, and their number in each."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = words.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    ends = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[np.cumsum(pc.list_value_length(words).to_numpy())]
    return flat.filter(filled), np.diff(ends, prepend=0)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``docs`` (text); the word "" stands for the documents' ends."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                counts = pc.value_counts(pa.concat_arrays([words_of(part.column("text"))[0], pa.array([""] * part.num_rows)]))
                yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _group(word: Column) -> Column:
    return F.pmod(F.crc32(F.substring(word, 1, 2).cast("binary")), F.lit(GROUPS)).cast("int")


class Model:
    """What a task needs to score texts: frequent words and their counts, group sizes, the network."""

    def __init__(self, words: list[str], counts: np.ndarray, groups: np.ndarray, total: int, distinct: int):
        self.words, self.counts, self.total, self.distinct = pa.array(words, pa.string()), counts, total, distinct
        #: Natural log of each group's words plus distinct words plus one.
        self.group_size = np.log(groups.sum(axis=1) + 1)
        own = np.zeros(WORDS)
        own[:min(len(words), WORDS)] = counts[:WORDS]
        self.network = Network(np.concatenate([own, groups[:, 0]]), MEMBERS)

    def ids(self, words: pa.Array, held: int = HELD) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the first ``held`` words (-1: rare) and its network id."""
        coded = words.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, self.words[:held]), -1).to_numpy().astype(np.int64)
        first = pc.utf8_slice_codeunits(coded.dictionary, 0, 2).dictionary_encode()
        group = np.array([zlib.crc32(w.encode()) % GROUPS for w in first.dictionary.to_pylist()], np.int64)[first.indices.to_numpy()]
        own = np.where((place >= 0) & (place < WORDS), place, WORDS + group)
        code = coded.indices.to_numpy()
        return (place[code], own[code]) if len(own) else (code.astype(np.int64), code.astype(np.int64))

    def documents(self, ids: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Every document's network ids with its end."""
        return [np.append(d, 0) for d in np.split(ids, np.cumsum(sizes)[:-1])]


def learn(training: DataFrame, model: Model, rate: float = 0.2) -> int:
    """Let the model's network learn from every row of ``training`` (doc_id, text), once; returns the number of words and ends.

    Each task teaches a copy of the network with its own documents.  The copies'
    weights are averaged, by the words that each has seen.  A first round over a
    part of the documents gives the copies of the second a common start.
    """
    first, seen = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_ROUND)) == 0, 0
    for rows in (training.where(first), training.where(~first)):
        shared = training.sparkSession.sparkContext.broadcast(model)

        def run(batches):
            network, n = copy.deepcopy(shared.value.network), 0
            for batch in batches:
                for part in slices(batch, "text"):
                    words, sizes = words_of(part.column("text"))
                    docs = shared.value.documents(shared.value.ids(words, WORDS)[1], sizes)
                    network.run([d[i:i + PIECE] for d in docs for i in range(0, len(d), PIECE)], rate)
                    n += len(words) + len(sizes)
            if n:
                weights = network.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights * n), pa.array(np.full(len(weights), n))],
                                                 names=["place", "weight", "n"])

        mean = (rows.select("text").mapInArrow(run, "place int, weight double, n long").groupBy("place")
                .agg((F.sum("weight") / F.sum("n")).alias("weight"), F.sum("n").alias("n")).toArrow().sort_by("place"))
        if mean.num_rows:
            model.network.load(mean.column("weight").to_numpy())
            seen += mean.column("n")[0].as_py()
        shared.unpersist()
    return seen


def fitted_model(training: DataFrame, counts: DataFrame, rate: float = 0.2) -> Model:
    """The model of the training documents (doc_id, text) and their ``counts``."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The least count that at most HELD words reach, from the numbers of words by size of count.
    band, held = F.floor(F.log2("n") * 8), 0
    least = None
    for row in counts.groupBy(band.alias("band")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("band")).collect():
        held += row.words
        if held > HELD:
            break
        least = row.least
    frequent = counts.where(F.col("n") >= least).toArrow() if least is not None else pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    words, n = frequent.column("word").to_pylist(), frequent.column("n").to_numpy()
    # The end comes first, then the words by count.
    order = sorted(range(len(words)), key=lambda i: (words[i] != "", -n[i], words[i]))
    words, n = [words[i] for i in order], n[order]
    if not words or words[0]:
        words, n = ["", *words], np.append(0, n)
    groups = np.zeros((GROUPS, 2))
    for row in counts.groupBy(_group(F.col("word")).alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        groups[row.g] = row.n, row.words
    for word, count in zip(words[:WORDS], n[:WORDS]):
        if count:
            groups[zlib.crc32(word[:2].encode()) % GROUPS] -= count, 1
    model = Model(words, n, groups, total, distinct)
    learn(training, model, rate)
    return model


def log_likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` (doc_id, text) scored, learning only from rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those in
    the training documents), train_tokens, base_score (log10 probability by
    counts alone, add-one smoothed) and score (the model's).  Null texts count
    as empty, and rows with a null ``held_out`` are trained on.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    model = fitted_model(training, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "held_out", "word", "n", "n_tokens", "n_known", "base", "model"]

    def run(batches):
        model: Model = shared.value
        logs = np.log(model.counts + 1)
        for batch in batches:
            for part in slices(batch, "text"):
                words, sizes = words_of(part.column("text"))
                place, ids = model.ids(words)
                rows, text = part.num_rows, np.repeat(np.arange(part.num_rows), sizes)
                network = model.network.run(model.documents(ids, sizes)).astype(np.float64)
                whose = np.repeat(np.arange(rows), sizes + 1)
                common, rare = place >= 0, place < 0
                count = np.where(common, logs[place], 0.0)
                other = ids >= WORDS  # words that the network knows by group only
                base = np.bincount(text, count, rows) + logs[0]
                inner = np.where(other, count - model.group_size[np.maximum(ids - WORDS, 0)], 0.0)
                score = np.bincount(whose, network, rows) + np.bincount(text, inner, rows)
                known = np.bincount(text, common, rows).astype(np.int64) + int(model.counts[0] > 0)
                nulls = pa.nulls(rows, pa.string())
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("doc_id"), part.column("held_out"), nulls, pa.array(np.zeros(rows, np.int64)),
                                                  pa.array(sizes.astype(np.int64) + 1), pa.array(known), pa.array(base), pa.array(score)], names=names)
                # The counts of rare words are joined: one row for each of a document's.
                coded = words.filter(pa.array(rare)).dictionary_encode()
                pairs, times = np.unique(text[rare] << 32 | coded.indices.to_numpy().astype(np.int64), return_counts=True)
                own = pa.array(pairs >> 32)
                empty = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("row").take(own), pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.bool_()),
                                                  coded.dictionary.take(pa.array(pairs & 0xFFFFFFFF)), pa.array(times.astype(np.int64)),
                                                  empty[0], empty[0], empty[1], empty[1]], names=names)

    scored = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "row long, doc_id long, held_out boolean, word string, n long, n_tokens long, n_known long, base double, model double")
    rare = counts.select("word", F.col("n").alias("count"))
    joined = scored.join(rare, "word", "left")
    rest = F.coalesce(F.sum(F.col("n") * F.log(F.coalesce("count", F.lit(0)) + 1)), F.lit(0.0))
    known = F.sum(F.coalesce("n_known", F.when(F.col("count") > 0, F.col("n")), F.lit(0)))
    size = log(model.total + model.distinct + 1)
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"), known.alias("n_known"),
        F.lit(int(model.total)).cast("long").alias("train_tokens"),
        ((F.max("base") + rest - F.max("n_tokens") * size) / log(10)).alias("base_score"),
        ((F.max("model") + rest) / log(10)).alias("score")).drop("row")
