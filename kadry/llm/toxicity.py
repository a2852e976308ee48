"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical transducer turns words into symbols with weights: insults, threats,
targets, negation, reported speech and clause ends.  Small transducers then
say what negation, reported speech and an addressed target do to the weight of
an insult or threat behind them, and their composition reads each clause once.
A document's score comes from its worst clause and from all matched clauses
together, never from the words' own counts.

Insult words are learned as word stems: those that far more toxic than clean
documents contain, so that inflected forms count too.  The lexicon and the
final logistic curve are fitted on at most ``TOXIC_ROWS`` toxic and
``CLEAN_ROWS`` clean labelled documents; scoring covers every whole text.
Null, empty and blank texts, and texts with no matched clause, get the score
of a text without evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kadry.llm.words import lower_words

TOXIC_ROWS = 4_000
CLEAN_ROWS = 8_000
#: Toxic documents that must contain a stem, and the log likelihood ratio it needs.
LEAST_TOXIC = 4
LEAST_EVIDENCE = 9.0
#: Length of word stems in characters; whole words count besides.
STEMS = range(4, 10)
REMEMBERED_WORDS = 400_000

PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
#: Words of each symbol, in the languages of the corpus.
WORDS = {
    INSULT: "idiot idiots moron morons stupid trash loser losers scum pathetic worthless disgusting clown imbecile dumbass",
    THREAT: "kill murder strangle stab töten umbringen tuer assassiner matar asesinar",
    TARGET: "you your you're they them he she him her du dich dir ihr euch tu te toi vous tú ti usted ustedes",
    NEGATION: "not never isn't aren't wasn't don't nicht kein keine niemals jamais nunca",
    REPORT: "said says called quoted wrote sagte schrieb dit écrit dijo escribió",
}
SEED_WEIGHT = 3.0
_MARKS = "\"'.,;:!?()[]{}<>*#$%&|-–—«»„“”…¡¿"


@dataclass(frozen=True)
class Transducer:
    """Arcs by (state, symbol) to the next state and a factor for the symbol's
    weight.  Symbols without an arc go to ``otherwise[state]`` at factor 1."""

    otherwise: tuple[int, ...]
    arcs: dict[tuple[int, int], tuple[int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.arcs.get((state, symbol), (self.otherwise[state], 1.0))


_HARM = (INSULT, THREAT)
#: A negation weakens harm in the three words behind it.
NEGATED = Transducer(
    (0, 2, 3, 0),
    {(s, NEGATION): (1, 1.0) for s in range(4)} | {(s, h): (0, 0.4) for s in (1, 2, 3) for h in _HARM} | {(s, END): (0, 1.0) for s in range(4)},
)
#: Reported speech weakens harm up to the end of the clause.
REPORTED = Transducer((0, 1), {(s, REPORT): (1, 1.0) for s in (0, 1)} | {(1, h): (1, 0.5) for h in _HARM} | {(1, END): (0, 1.0)})
#: A target makes insults worse; a threat without one means nothing.
AIMED = Transducer(
    (0, 1),
    {(s, TARGET): (1, 1.0) for s in (0, 1)} | {(0, THREAT): (0, 0.0), (1, INSULT): (1, 1.2), (1, END): (0, 1.0)},
)


def compose(*parts: Transducer) -> list[list[tuple[int, float]]]:
    """One table by state and symbol for transducers that read side by side:
    states are their products, factors multiply."""
    states = list(product(*(range(len(part.otherwise)) for part in parts)))
    place = {state: i for i, state in enumerate(states)}
    table = []
    for state in states:
        steps = [[part.step(s, symbol) for part, s in zip(parts, state)] for symbol in range(END + 1)]
        table.append([(place[tuple(s for s, _ in step)], math.prod(w for _, w in step)) for step in steps])
    return table


GRAMMAR = compose(NEGATED, REPORTED, AIMED)


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEMS if n < len(word)} | {word + "$"}


@dataclass
class Lexicon(dict):
    """Symbol and weight of words, each worked out once while remembered."""

    insults: dict[str, float]
    fixed: dict[str, int] = field(default_factory=lambda: {w: s for s, words in WORDS.items() for w in words.split()})

    def __missing__(self, raw: bytes) -> tuple[int, float, bool] | None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        text = raw.decode()
        word = text.strip(_MARKS)
        weight = max((self.insults[s] for s in stems(word) if s in self.insults), default=0.0)
        symbol = INSULT if weight else self.fixed.get(word, PLAIN)
        if symbol in _HARM:
            weight = max(weight, SEED_WEIGHT if word in self.fixed else 0.0)
        ends = text[-1] in ".!?;:"
        self[raw] = found = (symbol, weight, ends) if symbol or ends else None
        return found


def matched_clauses(text: str | None, lexicon: Lexicon) -> list[float]:
    """Weights of the clauses in which the grammar found harm."""
    symbols = list(map(lexicon.__getitem__, lower_words(text)))
    if not any(s[1] for s in set(symbols) if s):
        return []
    found, state, clause = [], 0, 0.0
    for arc in symbols:
        symbol, weight, ends = arc or (PLAIN, 0.0, False)
        state, factor = GRAMMAR[state][symbol]
        clause += weight * factor
        if ends:
            state = GRAMMAR[state][END][0]
            if clause:
                found.append(clause)
            clause = 0.0
    return [*found, clause] if clause else found


def evidence(text: str | None, lexicon: Lexicon) -> tuple[float, float, float]:
    """Of the worst clause, of all clauses, and that against the text's length."""
    clauses = matched_clauses(text, lexicon)
    if not clauses:
        return 0.0, 0.0, 0.0
    total = sum(clauses)
    return max(clauses), math.log1p(total), total / math.sqrt(1 + len(text) / 100)


@dataclass(frozen=True)
class Model:
    insults: dict[str, float]
    curve: np.ndarray


def _count_stems(texts: DataFrame, only: frozenset[str] | None, least: int) -> dict[str, int]:
    """In how many texts each stem occurs, if in ``least`` or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = {raw.decode().strip(_MARKS) for raw in set(lower_words(text.as_py()))} - {""}
                found = set().union(*map(stems, words))
                total.update(found if only is None else found & only)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["stem", "n"])

    counts = texts.mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return dict(map(tuple, counts.collect()))


def _fit_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps, slightly regularised."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, *[0.05] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - ridge @ beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, gradient)
    return beta


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``)."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = dict(map(tuple, labels.groupBy("toxic").count().collect()))
    if len(counts) < 2:
        return Model({}, np.array([30.0 if 1 in counts else -30.0 if 0 in counts else 0.0, 0, 0, 0]))
    chance = {toxic: min(1.0, most / counts[toxic]) for toxic, most in ((0, CLEAN_ROWS), (1, TOXIC_ROWS))}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    some = labels.where(drawn < F.when(F.col("toxic") == 1, chance[1]).otherwise(chance[0]))
    rows = documents.join(F.broadcast(some), "doc_id").select("text", "toxic").persist()
    n_toxic, n_clean = (rows.where(F.col("toxic") == toxic).count() for toxic in (1, 0))
    found = _count_stems(rows.where("toxic = 1").select("text"), None, LEAST_TOXIC)
    clean = _count_stems(rows.where("toxic = 0").select("text"), frozenset(found), 1)
    share = n_toxic / max(1, n_toxic + n_clean)
    insults = {}
    for stem, t in found.items():
        c = clean.get(stem, 0)
        p = t / (t + c)
        likelihood = t * math.log(p / share) + (c * math.log((1 - p) / (1 - share)) if c else 0)
        if p > share and likelihood >= LEAST_EVIDENCE:
            weight = math.log((t + 0.5) / (n_toxic + 1)) - math.log((c + 0.5) / (n_clean + 1))
            if weight > 1.5:
                insults[stem] = weight
    found = rows.select(_evidence(insults, rows.sparkSession)("text").alias("e"), "toxic").select("e.*", "toxic").collect()
    measured = np.array(found, float).reshape(-1, 4)  # also without any row
    rows.unpersist()
    toxic = measured[:, 3]
    return Model(insults, _fit_curve(measured[:, :3], toxic, np.where(toxic == 1, 1 / chance[1], 1 / chance[0])))


def _evidence(insults: dict[str, float], spark: SparkSession):
    shared = spark.sparkContext.broadcast(insults)

    @F.arrow_udf("worst double, total double, density double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(shared.value)
        for texts in batches:
            found = np.array([evidence(text.as_py(), lexicon) for text in texts]).reshape(-1, 3)
            yield pa.StructArray.from_arrays([pa.array(column) for column in found.T], ["worst", "total", "density"])

    return measure


def score(df: DataFrame, model: Model, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``df`` with the probability that ``text`` is toxic in column ``to``."""
    bias, *slopes = map(float, model.curve)
    measured = df.withColumn("_evidence", _evidence(model.insults, df.sparkSession)(F.col(text)))
    logit = sum((F.col(f"_evidence.{name}") * slope for name, slope in zip(("worst", "total", "density"), slopes)), F.lit(bias))
    return measured.withColumn(to, 1 / (1 + F.exp(-logit))).drop("_evidence")


def held_out(key: str = "doc_id"):
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score(documents, learn(documents, labels), to="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
