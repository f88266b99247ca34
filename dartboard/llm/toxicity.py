"""Toxicity scores that see through disguised words.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiooot``.  Such a token
is a noisy copy of a word: each character may stand for itself, for a letter
it resembles, or for nothing, and repeated letters may be too many.  These
readings form a lattice, and Viterbi decoding picks the one that a character
language model of the whole corpus finds likeliest, less the cost of each
change.  What was meant can stay open: a sign at the edge may be punctuation or
a letter, a repeated letter may belong there, and a spelled-out run may be one
word or several.  The likeliest word of each kind is a reading of the token, and
all readings are scored.

The score is a list of rules: a word, or the first letters of a family of
words, and the share of toxic documents among the labelled ones that have it.
Rules are chosen one at a time, best first, each judged by the documents that
no earlier rule covers, so that a word which only goes along with a toxic one
adds no rule.  A document's score is that of its strongest rule.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dartboard.llm.tables import rows_with_ids, staged

#: Documents are toxic from this score on.
TOXIC = 0.3
#: Labelled documents that rules are learned from, at most (about; drawn by a hash of doc_id).
SAMPLE = 10_000
#: Weight of the average document in a rule's share.
PRIOR = 10
#: Lengths of word beginnings that rules may name, and how many different words must share one.
STEMS, FAMILIES = (5, 6, 7), (2, 4)

#: Letters that digits and signs may stand for.
RESEMBLES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l",
}
#: What a change costs, in natural logarithms: another letter, a dropped sign, a dropped repeat.
SWAP, DROP, REPEAT = 1.0, 2.0, 0.5
#: How much less likely than the best a division of a spelled-out run may be.
MARGIN = 7.0
#: Letters of a run that are divided at a time; each part reaches as far into the next one.
RUN = 1000

_EDGE = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»“”‘’…¿¡"
#: What may stand around a word and not belong to it: signs like no letter, then punctuation that is like one, then any sign.
_AROUND = (_BLANK := "".join(c for c in _EDGE if c not in RESEMBLES), _BLANK + "!(", _EDGE)
_SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_REPEATED = re.compile(r"([^\W\d_])\1")
#: Plain numbers, prices and times, which are no disguised words.
_NUMBER = re.compile(r"[#+$€£-]?[0-9][0-9.,:/-]*[%$€£+]?")

#: Symbols of the language model: 0 outside words, 1-26 a-z, 27 any other letter.
SYMBOLS = 28
_OTHER = 27
_TABLE = bytes(c - 96 if 97 <= c <= 122 else _OTHER if c >= 0xC0 else 0 for c in range(256))
_REST_OF_LETTER = bytes(range(0x80, 0xC0))


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three symbols follow one another in all of ``docs``.

    Counted inside the tasks; what is shuffled and returned has at most
    ``SYMBOLS`` cubed rows however many documents there are.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for frame in frames:
            for value in frame[text]:
                data = (value or "").lower().encode("utf-8", "surrogatepass")
                for at in range(0, len(data), 1 << 20):
                    s = np.frombuffer(b"\0\0" + data[at : at + (1 << 20)].translate(_TABLE, _REST_OF_LETTER) + b"\0", dtype=np.uint8).astype(np.int32)
                    codes = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
                    if len(codes) < 5_000:
                        found, n = np.unique(codes, return_counts=True)
                        total[found] += n
                    else:
                        total += np.bincount(codes, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"symbols": seen, "n": total[seen]})

    rows = docs.select(text).mapInPandas(count, "symbols long, n long").groupBy("symbols").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    for symbols, n in rows:
        counts[symbols] = n
    return counts.reshape((SYMBOLS,) * 3)


def log_chances(counts: np.ndarray) -> np.ndarray:
    """Log probability of a symbol after two others, backed off to one and none."""
    one = counts.sum(axis=(0, 1)) + 1.0
    two = counts.sum(axis=0) + 5 * one / one.sum()
    two /= two.sum(axis=1, keepdims=True)
    three = counts + 5 * two
    return np.log(three / three.sum(axis=2, keepdims=True)).astype(np.float32)


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER


@dataclass
class Restorer:
    """Reads disguised tokens with a character language model (``log_chances``)."""

    chances: np.ndarray
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def words(self, text: str | None) -> list[tuple[str, ...]]:
        """The lower-cased words of ``text`` in order, each with all its readings."""
        text = (text or "").lower()
        found, at = [], 0
        for run in _SPACED.finditer(text):
            found += map(self.readings, text[at : run.start()].split())
            found.append(self.readings(run.group()))
            at = run.end()
        found += map(self.readings, text[at:].split())
        return [readings for readings in found if readings]

    def readings(self, token: str) -> tuple[str, ...]:
        """The words that may be behind ``token``, or behind a run of characters with spaces between; none for numbers."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= 100_000:
                self.known.clear()
            found = self.known[token] = self._read(token)
        return found

    def _read(self, token: str) -> tuple[str, ...]:
        spelled = " " in token
        token = token.replace(" ", "").strip(_BLANK)
        if token.isalpha():
            if not spelled and not _REPEATED.search(token):
                return (token,)
            forms = [token]
        elif _NUMBER.fullmatch(token):
            return ()
        else:
            forms = dict.fromkeys(token.lstrip(left).rstrip(right) for left in _AROUND for right in _AROUND)
        found: dict[str, None] = {}
        for form in forms:
            for word in (self._decode(form), form if form.isalpha() else self._decode(form, whole=True)):
                found |= dict.fromkeys([word] if word else [])
                if spelled:
                    found |= dict.fromkeys(self._split(word))
        return tuple(found)

    def _split(self, letters: str) -> Iterator[str]:
        """The words in all divisions of ``letters`` that are nearly as likely as the best one."""
        for at in range(0, len(letters), RUN):
            part = letters[at : at + 2 * RUN]
            words = []
            until = [0.0] + [np.inf] * len(part)
            for i in range(len(part)):
                a = b = 0
                cost = 0.0
                for j in range(i, len(part)):
                    s = _symbol(part[j])
                    cost -= float(self.chances[a, b, s])
                    a, b = b, s
                    word = cost - float(self.chances[a, b, 0])
                    words.append((i, j + 1, word))
                    until[j + 1] = min(until[j + 1], until[i] + word)
                    # However it ends, a word this unlikely is in no division that counts.
                    if until[i] + cost > until[j + 1] + 2 * MARGIN:
                        break
            after = [np.inf] * len(part) + [0.0]
            for i, j, cost in reversed(words):
                after[i] = min(after[i], cost + after[j])
            yield from (part[i:j] for i, j, cost in words if until[i] + cost + after[j] <= until[-1] + MARGIN)

    def _decode(self, token: str, whole: bool = False) -> str:
        """Viterbi over the last two symbols; each state keeps its cost and path.

        ``whole`` keeps each character that is or resembles a letter.
        """
        chances = self.chances
        states = {(0, 0): (0.0, None)}
        before, run = "", 0
        for c in token:
            run = run + 1 if c == before else 1
            before = c
            # A repeated sign is one disguise, paid for once.
            letters = c if c.isalpha() else RESEMBLES.get(c, "")
            options = [(letter, 0.0 if run > 1 or letter == c else SWAP) for letter in letters]
            if not letters or not whole and (run > 1 or letters != c):
                options.append(("", DROP if run == 1 else REPEAT if letters else 0.0))
            after: dict = {}
            for (a, b), (cost, path) in states.items():
                for letter, price in options:
                    if letter:
                        s = _symbol(letter)
                        state, total, way = (b, s), cost + price - float(chances[a, b, s]), (path, letter)
                    else:
                        state, total, way = (a, b), cost + price, path
                    if state not in after or total < after[state][0]:
                        after[state] = (total, way)
            states = after
        _, path = min(((cost - float(chances[a, b, 0]), path) for (a, b), (cost, path) in states.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


def features(words: list[tuple[str, ...]]) -> dict[str, set[str]]:
    """What rules can name in a document, each with the words it comes after.

    ``word``, ``stem*`` (a longer word begins so) and ``stem*n`` (n different ones do).
    """
    found: dict[str, set[str]] = defaultdict(set)
    family: dict[str, set[str]] = defaultdict(set)
    before = ""
    for readings in words:
        for word in readings:
            found[word].add(before)
            for n in STEMS:
                if len(word) > n:
                    stem = word[:n] + "*"
                    found[stem].add(before)
                    family[stem].add(readings[0])
        before = readings[0]
    for stem, members in family.items():
        for n in FAMILIES:
            if len(members) >= n:
                found[f"{stem}{n}"] = found[stem]
    return found


@dataclass
class ToxicityModel:
    """Rules with their scores, the score of a document that has none, and the reader of disguised words."""

    rules: dict[str, float]
    base: float
    restorer: Restorer

    def __post_init__(self):
        self.heads = {rule.split("*")[0][:4] for rule in self.rules}

    def score(self, text: str | None) -> float:
        heads = self.heads
        words = [r for r in set(self.restorer.words(text)) if len(r) > 1 or r[0][:4] in heads]
        return max((self.rules.get(f, 0.0) for f in features(words)), default=0.0) or self.base if words else self.base


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the labelled rows of ``docs``, about ``sample`` of them at most.

    ``labels`` has doc_id and toxic (0 or 1; rows with null are left out).
    The language model covers all of ``docs``.  Without labelled documents
    there are no rules and every score is 0.
    """
    spark = docs.sparkSession
    restorer = Restorer(log_chances(letter_counts(docs)))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = rows_with_ids(docs.select("doc_id", "text"), drawn).join(drawn, "doc_id")
    texts = staged(texts.repartition(spark.sparkContext.defaultParallelism * 2), "labelled_texts")
    counts = {row.toxic: row.n for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, every = counts.get(1, 0), sum(counts.values())
    if not toxic:
        return ToxicityModel({}, 0.0, restorer)
    average = toxic / every
    shared = spark.sparkContext.broadcast(restorer)

    def present(wanted=None):
        def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = wanted.value if wanted else None
            for frame in frames:
                for doc_id, text in zip(frame["doc_id"], frame["text"]):
                    found = features(shared.value.words(text))
                    kept = [f for f in found if names is None or f in names]
                    # Contexts tell whether a word of toxic documents is free or part of a copied passage.
                    if kept:
                        yield pd.DataFrame({"feature": kept, "doc_id": doc_id, "contexts": [[] if names else sorted(found[f]) for f in kept]})

        return rows

    schema = "feature string, doc_id long, contexts array<string>"
    in_toxic = staged(texts.filter("toxic = 1").mapInPandas(present(), schema), "toxic_features")
    support = in_toxic.groupBy("feature").agg(F.count("*").alias("docs"), F.size(F.array_distinct(F.flatten(F.collect_list("contexts")))).alias("contexts"))
    support = {r.feature: r.n for r in support.select("feature", F.least("docs", "contexts").alias("n")).filter("n >= 3").collect()}
    wanted = spark.sparkContext.broadcast(frozenset(support))
    in_clean = staged(texts.filter("toxic = 0").mapInPandas(present(wanted), schema).select("feature", "doc_id"), "clean_features")
    clean = {r.feature: r.n for r in in_clean.groupBy("feature").agg(F.count("*").alias("n")).collect()}

    def part(yes: int, no: int) -> float:
        return (yes + PRIOR * average) / (yes + no + PRIOR)

    full = {f: part(n, clean.get(f, 0)) for f, n in support.items()}
    worth = {f: p for f, p in full.items() if p >= TOXIC}
    names = spark.createDataFrame([(f,) for f in worth], "feature string")
    has = {kind: defaultdict(set) for kind in (0, 1)}
    for kind, rows in ((1, in_toxic), (0, in_clean)):
        for r in rows.join(F.broadcast(names), "feature").select("feature", "doc_id").toLocalIterator():
            has[kind][r.feature].add(r.doc_id)
    return ToxicityModel(_cover(worth, support, has[1], has[0], part), average / 4, restorer)


def _cover(worth: dict, support: dict, toxic: dict, clean: dict, part) -> dict[str, float]:
    """Rules in order of their share among the documents that no earlier rule covers.

    A rule's score is the geometric mean of that share and its share among all
    documents, so that few uncovered documents don't make a weak rule count.
    """
    covered: set = set()
    queue = [(-p, -support[f], f) for f, p in worth.items()]
    heapq.heapify(queue)
    rules = {}
    while queue:
        before, n, f = heapq.heappop(queue)
        now = part(min(support[f], len(toxic[f] - covered)), len(clean[f] - covered))
        if now < -before - 1e-12:
            if now >= TOXIC / 2:
                heapq.heappush(queue, (-now, n, f))
            continue
        rules[f] = (worth[f] * now) ** 0.5
        covered |= toxic[f] | clean[f]
    return rules


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the chance, 0 to 1, that the whole text is toxic.

    Null, empty and wordless texts get the score of a document without rules.
    A column of ``docs`` that has this name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        rate = shared.value.score
        return pd.Series([rate(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))


def held_out(doc_id: str = "doc_id"):
    """Whether a labelled row is kept from training: a quarter of them, by the CRC32 of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
