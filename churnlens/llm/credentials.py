"""Find secrets in texts: known shapes, and passwords judged by what guessing them would cost."""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from churnlens.llm.batches import add_columns, free_name

#: Kinds of span, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Values of credentials.  After a name they go to the closing quote, or else to white space (separators at
#: the end, which the caller takes off, don't count); in an address, to the @ before the host.  No repeat gives
#: characters back, so a value of any length takes no memory for each of them.
CONTEXT = re.compile(r"""(?:password|passwd|passphrase|pwd|secret|token|api_?key)["']?\x20*[:=]\x20*(?:
    "(?=(?:\\.|[^"\\\n]){6})((?:\\.|[^"\\\n]++)++)"(?!\w) | '(?=(?:\\.|[^'\\\n]){6})((?:\\.|[^'\\\n]++)++)'(?!\w)
    | ["']?+(?=(?:[^\s"']|["'](?=\w)){5}[,;]*+(?:[^\s"']|["'](?=\w)))((?:[^\s"']++|["'](?=\w))++))
    | ://[^\s:/@]+:(?:(?!\d{1,5}\b)((?:(?!://)[^\s@]){6,}+(?=@)) | ([^\s"'@,;]{6,}))""", re.I | re.A | re.X)
CUES = ("passw", "passp", "pwd", "secret", "token", "api_key", "apikey", "://")

#: Common passwords and words in them, most used first; a word's place is its guess cost.
WORDS = """password admin welcome login letmein qwerty monkey dragon master hello freedom whatever shadow sunshine
princess football baseball superman batman michael jordan jennifer hunter ranger buster soccer hockey killer george
charlie andrew michelle love secret summer winter spring autumn test guest root user default changeme example sample
token server system database network internet computer access private public company office service support manager
pass word my the and for you your me new old big red blue green black white home house""".split()
RANK = {w: i + 1 for i, w in enumerate(WORDS)}
LONGEST = max(map(len, WORDS))
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
WALKS = [*KEY_ROWS, *[r[::-1] for r in KEY_ROWS], "abcdefghijklmnopqrstuvwxyz"]
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")
LEET = str.maketrans("013457@$", "oleastas")


def guess_cost(value: str, enough: float = float("inf")) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes; ``enough`` if it is sure to reach that.

    best[i] is the least cost of the first i characters.  The last segment is
    a word (its place in WORDS, more if capitals or digits stand for letters),
    a date, a repeated character, a keyboard walk, or one brute-force
    character; every further pattern segment also costs its place in the order.
    """
    lower, n = value.lower(), len(value)
    plain = lower.translate(LEET)
    best = [0.0] + [float("inf")] * n

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    run = 0
    for i, c in enumerate(value):
        # No segment of several characters ends further ahead at a lower cost.
        if i % 16 == 15 and min(best[i:i + 11]) >= enough:
            return enough
        so_far = best[i]
        reach(i + 1, so_far + log10(10 if c.isdigit() else 26 if c.islower() or c.isupper() else 33))
        so_far += 0.5
        for j in range(i + 3, min(n, i + LONGEST) + 1):
            if rank := RANK.get(plain[i:j]):
                changed = (value[i:j] != lower[i:j]) + (lower[i:j] != plain[i:j])
                reach(j, so_far + log10(rank + 1) + 0.5 * changed)
            if any(lower[i:j] in walk for walk in WALKS):
                reach(j, so_far + log10(40 * (j - i)))
        if c.isdigit() and (date := DATE.match(value, i)):
            reach(date.end(), so_far + log10(365 * 100 if date.end() - i > 4 else 100))
        if c != value[run]:
            run = i
        # Deep in a run of one character, a repeat from its start on costs less than a new one.
        j = i + 1 if i - run <= LONGEST else n
        while j < n and value[j] == c:
            j += 1
            if j - i >= 3:
                reach(j, so_far + log10(95 * (j - i)))
    return best[n]


@lru_cache(100_000)
def _cost_of_short(value: str, enough: float) -> float:
    return guess_cost(value, enough)


def secret_spans(text: str | None, min_cost: float = 9.0) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; positions in code points.

    assign: values of 12 or more characters after a credential's name; access:
    cloud access keys; hex: 16 or more hex digits; password: values in a
    credential's place that take over 10^min_cost guesses, or that go on after
    their assign span.
    """
    if not text:
        return []
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(cue in lower for cue in CUES):
        assigned = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        starts = [start for start, *_ in assigned]
        found += assigned
        for m in CONTEXT.finditer(text):
            start, value = m.start(m.lastindex), m[m.lastindex]
            if m.lastindex == 3:
                value = value.rstrip(",;")
            end = start + len(value)
            cost = _cost_of_short if len(value) <= 128 else guess_cost
            before = bisect_right(starts, start)
            covered = assigned[before - 1][1] if before else 0
            if end > covered if start < covered else cost(value, min_cost) >= min_cost:
                found.append((start, end, "password"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(docs: DataFrame, text: str = "text", min_cost: float = 9.0) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, end, kind); empty for null and clean texts."""
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())])
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(t, min_cost)] for t in texts.to_pylist()]
        return [pa.array(found, kind)]

    return add_columns(docs, text, [StructField("secrets", ArrayType(span))], compute)


def redacted(text: str | None, min_cost: float = 9.0) -> str | None:
    """``text`` with each run of secrets replaced by <SECRET>."""
    parts, at = [], 0
    for start, end, _ in secret_spans(text, min_cost):
        if start >= at:
            parts += [text[at:start], "<SECRET>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact(docs: DataFrame, text: str = "text", min_cost: float = 9.0) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; nothing else changes."""
    name = free_name(docs, "redacted")
    clean = add_columns(docs, text, [StructField(name, StringType())], lambda texts: [pa.array([redacted(t, min_cost) for t in texts.to_pylist()], pa.string())])
    return clean.withColumn(text, clean[name]).drop(name)
