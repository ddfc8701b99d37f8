"""Toxicity scores from a weighted grammar of hostile clauses.

The grammar is a chain of finite-state steps, each reading what the one before
it wrote. The first maps words to symbols: insults, violence, intentions,
targets, negations, reported speech and clause ends. The next ones rewrite
hostile symbols by their surroundings: what stands in the scope of a negation
is denied, what follows a verb of saying is reported, an insult tied to a
person is aimed, and announced or demanded violence against a person is a
threat. Words such as "clown" or "trash" are hostile only when aimed.

Each outcome has a fixed weight, so a threat always weighs more than a bare
insult, and a denied one nothing. What is learned from labelled documents is
how surely a weight means a toxic text, and the beginnings of words that act
as insults, which is how languages without a list of their own get theirs. It
is fitted on documents whose own labels did not choose the word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.labelled import held_out, training_texts
from mercata.llm.storage import stored
from mercata.llm.text_arrays import Texts, owners, span_hashes, texts_of
from mercata.sources.tables import read_table

TRAINING_ROWS = 16_000
FEATURES = 5

# Words in lower case by symbol, in English, German, French and Spanish.
WORDS = {
    # Insults in any use, and words that insult only when aimed at someone.
    "I": "idiot idiots moron morons imbecile imbeciles bastard bastards scum loser losers stupid worthless pathetic "
         "idioten trottel abschaum crétin crétins imbécile imbéciles imbécil estúpido estúpida",
    "m": "trash garbage filth vermin clown clowns dumb disgusting pig pigs rat rats müll ordure basura payaso",
    "k": "kill hurt destroy beat stab shoot burn smash strangle töten umbringen tuer frapper matar matarte",
    "w": "will shall must should gonna going want i'll we'll they'll he'll she'll werde werden vais va vamos voy",
    "t": "you he she him her they them du dich ihr euch tu toi te vous usted tú ustedes ti",
    "T": "you're he's she's they're eres",
    "b": "are is was were am be bist ist seid sind es est êtes sont son",
    "n": "not never no nobody none neither without isn't aren't wasn't won't don't nicht kein keine nie niemand pas "
         "jamais personne nunca ningún nadie",
    "r": "said says saying wrote called calls quoted claimed reported sagte schrieb nannte dit écrit dijo escribió llamó",
}
# Steps after the first: a pattern over symbols and what its match turns hostile symbols into.
# ``i`` is a learned insult and ``e`` ends a clause; no pattern reaches over it.
STEPS = [
    (b"n[^e]{1,4}", b"Iimk", b"dddd"),
    (b"r[^e]{1,5}", b"Iimk", b"qqqq"),
    (b"(?:T|tb)[^e]{0,3}[Iim]|t[Iim]|[Ii][^e]?t", b"Iim", b"AaA"),
    (b"(?:^|e|w[^e]{0,2})k[^e]?t", b"k", b"K"),
]
# What each outcome adds to the weight of a text, for listed and for learned insults.
WEIGHTS = {"I": 1.0, "A": 2.0, "K": 3.0, "q": 0.05}
LEARNED_WEIGHTS = {"i": 1.0, "a": 2.0}
_MACHINES = [(re.compile(pattern), bytes.maketrans(read, written)) for pattern, read, written in STEPS]
_SYMBOL_WEIGHTS = np.zeros((256, 2))
for _column, _weights in enumerate((WEIGHTS, LEARNED_WEIGHTS)):
    for _symbol, _weight in _weights.items():
        _SYMBOL_WEIGHTS[ord(_symbol), _column] = _weight


def read_clauses(symbols: bytes) -> bytes:
    """Pass the symbols of a text through all steps: hostile ones come out as what their clause makes of them."""
    for machine, written in _MACHINES:
        symbols = machine.sub(lambda clause: clause[0].translate(written), symbols)
    return symbols


# Word characters are letters, digits, the apostrophe and all non-ASCII bytes.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), 39]] = False
_CLAUSE_ENDS = np.zeros(256, np.uint8)
_CLAUSE_ENDS[[ord(c) for c in ".!?;\n"]] = 1
# Text read at once. The arrays made of it take many times as much memory.
READ_BYTES = 1 << 18
# Lengths of word beginnings in bytes.
STEMS = (4, 5, 6, 7, 8)


def _stem_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first ``size`` bytes of the longer words, and which words those are."""
    longer = np.flatnonzero(ends - starts > size)
    return span_hashes(texts.data, starts[longer], starts[longer] + size), longer


def _hash_words(words: str) -> np.ndarray:
    texts = next(texts_of(pa.array([words])))
    starts, ends, _ = texts.spans(_SEPARATORS)
    return span_hashes(texts.data, starts, ends)


def stem_counts(rows: DataFrame) -> DataFrame:
    """For each word beginning, the toxic and the clean texts of each half that have it: (stem, half, toxic, clean)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column(0).to_numpy()
            toxic = batch.column(1).to_numpy() > 0.5
            for texts in texts_of(batch.column(2), READ_BYTES):
                texts = texts.lowered()
                starts, ends, bounds = texts.spans(_SEPARATORS)
                owner = owners(bounds)
                found = []
                for size in STEMS:
                    stems, longer = _stem_hashes(texts, starts, ends, size)
                    pairs = np.empty(len(stems), [("stem", np.uint64), ("text", np.int64)])
                    pairs["stem"], pairs["text"] = stems, owner[longer]
                    found.append(np.unique(pairs))
                found = np.concatenate(found)
                text = texts.first + found["text"]
                for half in (0, 1):
                    here = halves[text] == half
                    stems, place = np.unique(found["stem"][here], return_inverse=True)
                    hits = np.bincount(place, toxic[text[here]], len(stems)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(stems.view(np.int64)), pa.array(np.full(len(stems), half, np.int32)), pa.array(hits),
                         pa.array(np.bincount(place, minlength=len(stems)) - hits)], ["stem", "half", "toxic", "clean"])

    return (rows.select("half", "label", "text").mapInArrow(count, "stem long, half int, toxic long, clean long")
            .groupBy("stem", "half").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learned_insults(counts: DataFrame, toxic: int, clean: int, most: int = 20_000) -> np.ndarray:
    """Word beginnings that ``toxic`` texts surely have more often than ``clean`` ones (three times at least)."""
    totals = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    doubt = 2.5 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    surely = F.log(ratio) - doubt
    chosen = totals.where((F.col("toxic") >= 5) & (surely > float(np.log(3)))).orderBy(surely.desc(), "stem").limit(most)
    return np.sort(np.array([row["stem"] for row in chosen.select("stem").collect()], np.int64).view(np.uint64))


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


@dataclass(frozen=True)
class Lexicon:
    """The first step of the grammar: from words to symbols."""

    words: np.ndarray
    symbols: np.ndarray
    insults: np.ndarray

    @classmethod
    def of(cls, insults: np.ndarray) -> Lexicon:
        hashes = {symbol: _hash_words(words) for symbol, words in WORDS.items()}
        words = np.concatenate(list(hashes.values()))
        symbols = np.concatenate([np.full(len(h), ord(symbol), np.uint8) for symbol, h in hashes.items()])
        order = np.argsort(words)
        return cls(words[order], symbols[order], insults)

    def clauses(self, texts: Texts) -> np.ndarray:
        """Per text the weight of its listed and of its learned clauses, then the number of words."""
        texts = texts.lowered()
        starts, ends, bounds = texts.spans(_SEPARATORS)
        hashes = span_hashes(texts.data, starts, ends)
        symbols = np.full(len(starts), ord(" "), np.uint8)
        for size in STEMS:
            stems, longer = _stem_hashes(texts, starts, ends, size)
            symbols[longer[_is_in(stems, self.insults)]] = ord("i")
        known = np.flatnonzero(_is_in(hashes, self.words))
        symbols[known] = self.symbols[np.searchsorted(self.words, hashes[known])]
        # A clause end between two words becomes a symbol after the first.
        marks = np.concatenate([[0], np.cumsum(_CLAUSE_ENDS[texts.data])])
        following = np.append(starts[1:], len(texts.data))[:len(starts)]
        ended = marks[following] > marks[ends]
        sentence = np.repeat(symbols, 1 + ended)
        places = np.arange(len(symbols)) + np.concatenate([[0], np.cumsum(ended)])[:-1][:len(symbols)]
        sentence[places[ended] + 1] = ord("e")
        cuts = np.append(places, len(sentence))[bounds]

        found = np.zeros((len(texts), 3))
        found[:, 2] = np.diff(bounds)
        hostile = np.flatnonzero(np.isin(symbols, np.frombuffer(b"Iimk", np.uint8)))
        for i in np.unique(np.searchsorted(bounds, hostile, "right") - 1):
            outcome = read_clauses(sentence[cuts[i]:cuts[i + 1]].tobytes())
            found[i, :2] = np.bincount(np.frombuffer(outcome, np.uint8), minlength=256) @ _SYMBOL_WEIGHTS
        return found


def clause_features(found: np.ndarray) -> np.ndarray:
    """What the score weighs: listed and learned clauses, alone and against the length of the text, and the length."""
    clauses, words = found[:, :2], found[:, 2:]
    return np.hstack([np.log1p(clauses), np.log1p(1000 * clauses / (words + 20)), np.log1p(words)])


def _per_text(texts_to_rows, extra: str):
    """A batch function that keeps the first column and adds what ``texts_to_rows`` makes of the second."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1), READ_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(texts_to_rows(texts))],
                    [batch.schema.names[0], extra])
            # Workers stay for later tasks; what they have freed should not count against the executor.
            del batch
            pa.default_memory_pool().release_unused()
    return rows


@dataclass(frozen=True)
class ClauseModel:
    """The fitted grammar: its lexicon and what the weights of clauses say about a text."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        logit = clause_features(self.lexicon.clauses(texts)) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_clauses(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 4, fold: int = 2,
                training_rows: int = TRAINING_ROWS, text: str = "text", key: str = "doc_id") -> ClauseModel:
    """Fit on at most ``training_rows`` labelled documents outside the held-out fold.

    For fitting, each half is read with the insults learned
    from the other. Without labelled documents every score is 0.5; with labels
    of one kind only, scores are near that label.
    """
    rows = stored(training_texts(docs, labels, label, folds, fold, training_rows, text, key)
                  .select(F.pmod("draw", F.lit(2)).cast("int").alias("half"), "label", "text"), "labelled-texts")
    sizes = {row["half"]: row for row in rows.groupBy("half").agg(
        F.count_if(F.col("label") > 0.5).alias("toxic"), F.count_if(F.col("label") <= 0.5).alias("clean")).collect()}
    counts = stored(stem_counts(rows), "stem-counts")

    def lexicon_of(halves: list[int]) -> Lexicon:
        return Lexicon.of(learned_insults(counts.where(F.col("half").isin(halves)),
                                          *[sum(sizes[h][kind] for h in halves if h in sizes) for kind in ("toxic", "clean")]))

    def examples_of(half: int) -> DataFrame:
        lexicon = lexicon_of([1 - half])
        features = _per_text(lambda texts: list(clause_features(lexicon.clauses(texts))), "features")
        return (rows.where(F.col("half") == half).select("label", "text")
                .mapInArrow(features, "label double, features array<double>"))

    examples = stored(examples_of(0).unionByName(examples_of(1)), "clause-features")
    lexicon = lexicon_of([0, 1])
    if examples.isEmpty():
        weights, bias = np.zeros(FEATURES), 0.0
    else:
        # More hostile clauses never lower a score; only the length of a text may count for or against it.
        lowest = Matrices.dense(1, FEATURES, [0.0] * (FEATURES - 1) + [-np.inf])
        model = LogisticRegression(regParam=0.001, maxIter=60, family="binomial", lowerBoundsOnCoefficients=lowest).fit(
            examples.select("label", array_to_vector("features").alias("features")))
        weights, bias = model.coefficients.toArray(), float(np.clip(model.intercept, -30, 30))
    return ClauseModel(lexicon, weights, bias)


def score_toxicity(docs: DataFrame, model: ClauseModel, folds: int = 4, fold: int = 2, threshold: float = 0.3,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    Scores every whole text. Null and empty texts get the score of a text
    without clauses; equal texts score alike. Other columns of ``docs`` are
    not read.
    """
    chosen = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = chosen.schema["doc_id"].dataType.simpleString()
    return (chosen.mapInArrow(_per_text(model.scores, "score"), f"doc_id {key_type}, score double")
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; only texts pass through Python."""
    model = fit_clauses(docs, labels, text=text)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(texts) for texts in texts_of(column, READ_BYTES))]))

    return docs.where(score(F.coalesce(F.col(text), F.lit(""))) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, fitted on the labels beside them."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, fit_clauses(docs, read_table(spark, folder, "labels")))
