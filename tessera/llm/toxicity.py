"""Toxicity by a weighted finite-state grammar over the clauses of a text.

Words become symbols: insult, threat, target, negation, reported speech, other. Small
transducers each follow one aspect of a clause and weigh what they read; composed, they
form one table that a clause runs through once. An insult aimed at somebody weighs more,
a negated or quoted one less, and a threat counts only with a target. Insulting word
stems and the final scale are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.texts import chosen_rows, map_texts, slice_texts, text_slices

#: Labelled rows to learn from at most; their ids are broadcast.
LABELLED_ROWS = 40_000
#: Stems kept at most, the best supported first.
STEMS = 2_000
STEM_LENGTHS = range(4, 11)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
INSULTS = "idiot moron stupid scum worthless pathetic loser trash disgusting bastard bitch asshole retard imbecile".split()
THREATS = "kill hurt murder destroy strangle stab shoot beat".split()
TARGETS = "you your yours they them he she him her those these everyone".split()
NEGATIONS = "not no never isn't aren't wasn't don't won't nobody without".split()
REPORTS = "said says wrote called quoted reported claimed alleged".split()
WORDS = {w: s for s, ws in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws}

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[a-z]+)?")


@dataclass(frozen=True)
class Transducer:
    """Moves maps (state, symbol) to (next state, weight); other pairs keep the state and weigh 1."""

    moves: dict[tuple[int, int], tuple[int, float]]


NEGATING = Transducer({
    (0, NEGATION): (3, 1), **{(n, OTHER): (n - 1, 1) for n in (1, 2, 3)}, **{(n, TARGET): (n - 1, 1) for n in (1, 2, 3)},
    **{(n, s): (0, 0.5) for n in (1, 2, 3) for s in (INSULT, THREAT)}, **{(n, NEGATION): (0, 1) for n in (1, 2, 3)},
})
REPORTING = Transducer({(0, REPORT): (1, 1), (1, INSULT): (1, 0.7), (1, THREAT): (1, 0.7)})
AIMING = Transducer({(0, TARGET): (1, 1), (1, REPORT): (0, 1), (1, INSULT): (1, 1.5), (0, THREAT): (2, 0), (1, THREAT): (1, 1), (2, TARGET): (1, 1)})


def compose(parts: list[Transducer]) -> dict[tuple[int, int], tuple[int, float]]:
    """One transducer that runs all ``parts`` together; its weights are the products of theirs."""
    names, table = {(0,) * len(parts): 0}, {}
    queue = [(0,) * len(parts)]
    for state in queue:
        for symbol in range(6):
            moved = [p.moves.get((s, symbol), (s, 1.0)) for p, s in zip(parts, state)]
            after = tuple(m[0] for m in moved)
            if after not in names:
                names[after] = len(names)
                queue.append(after)
            table[names[state], symbol] = (names[after], float(np.prod([m[1] for m in moved])))
    return table


GRAMMAR = compose([NEGATING, REPORTING, AIMING])
#: What stands before a threat and weakens it, also if its target follows later.
CONTEXT = compose([NEGATING, REPORTING])


@dataclass
class ToxicityModel:
    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    offset: float = -4.0
    slope: float = 4.0


class Matcher:
    """Finds the clauses that hold an insult or a threat, and scores them."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.automaton = ahocorasick.Automaton()
        for threat in THREATS:
            self.automaton.add_word(threat, (len(threat), THREAT, 2.0))
        for stem, weight in stems.items():
            self.automaton.add_word(stem, (len(stem), INSULT, weight))
        self.automaton.make_automaton()

    def score(self, text: str) -> tuple[float, int]:
        """Summed weight of the matched clauses of a text, and their number."""
        text = text.lower()
        found: dict[int, tuple[int, float]] = {}
        for end, (size, symbol, weight) in self.automaton.iter(text):
            start = end - size + 1
            whole = symbol == INSULT or end + 1 == len(text) or not text[end + 1].isalpha()
            if whole and (start == 0 or not text[start - 1].isalpha()) and weight > found.get(start, (0, 0.0))[1]:
                found[start] = (symbol, weight)
        total, clauses, done = 0.0, 0, 0
        for start in sorted(found):
            if start < done:
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in ".!?;:\n"))
            stop = CLAUSE_END.search(text, start)
            done = stop.end() if stop else len(text)
            weight = self.clause(text, begin, done, found)
            total, clauses = total + weight, clauses + (weight > 0)
        return total, clauses

    def clause(self, text: str, begin: int, end: int, found: dict[int, tuple[int, float]]) -> float:
        state, context, total, threat = 0, 0, 0.0, 0.0
        for word in WORD.finditer(text, begin, end):
            symbol, weight = found.get(word.start()) or (WORDS.get(word[0], OTHER), 0.0)
            state, factor = GRAMMAR[state, symbol]
            context, weakened = CONTEXT[context, symbol]
            total += weight * factor
            if symbol == THREAT and not factor:
                threat = weight * weakened  # counts once its target follows
            elif symbol == TARGET and threat:
                total, threat = total + weight + threat, 0.0
        return total


def _labelled(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    chosen = chosen_rows(labels, "toxic", rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Word stems that occur in far more toxic texts than chance explains, with log-odds weights."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for part in text_slices(batch):
                for text, toxic in zip(slice_texts(part), part.column("toxic").to_pylist()):
                    words = set(WORD.findall(text.lower()))
                    seen[int(toxic > 0)].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
                    seen[int(toxic > 0)][""] += 1
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([seen[k][s] for s in stems], pa.int64()) for k in (1, 0))], names=["stem", "toxic", "clean"])

    counts = labelled.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.persist()
    try:
        texts = counts.where("stem = ''").first()
        if texts is None or not texts.toxic or not texts.clean:
            return {}
        share = texts.toxic / (texts.toxic + texts.clean)
        n, k = F.col("toxic") + F.col("clean"), F.col("toxic")
        rate = k / n
        # Bound on the chance of k toxic texts among n; every stem counted had that chance.
        surprise = k * F.log(rate / share) + F.when(k < n, (n - k) * F.log((1 - rate) / (1 - share))).otherwise(0)
        odds = F.log((k + 0.5) / (texts.toxic + 1)) - F.log((F.col("clean") + 0.5) / (texts.clean + 1))
        best = (
            counts.where((F.col("stem") != "") & (rate > F.lit(max(0.5, 3 * share) if share < 0.3 else 0.9)))
            .select("stem", surprise.alias("surprise"), odds.alias("odds"))
            .where(F.col("surprise") > float(np.log(max(2, counts.count())) + 2))
            .orderBy(F.desc("surprise"), F.desc(F.length("stem")), "stem").limit(10 * STEMS).collect()
        )
    finally:
        counts.unpersist()
    out: dict[str, float] = {}
    for row in best:
        akin = any(stem.startswith(row.stem) or row.stem.startswith(stem) for stem in out)
        if len(out) < STEMS and not akin:
            out[row.stem] = float(row.odds)
    return out


def _scores(texts: list[str], model: ToxicityModel, matcher: Matcher) -> list[np.ndarray]:
    found = [matcher.score(t) for t in texts]
    total = np.array([f[0] for f in found], float)
    score = 1 / (1 + np.exp(-(model.offset + model.slope * np.log1p(total))))
    return [score, total, np.array([f[1] for f in found], np.int64)]


FIELDS = [T.StructField("score", T.DoubleType()), T.StructField("weight", T.DoubleType()), T.StructField("n_clauses", T.LongType())]


def fit(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn stems and scale from at most ``labelled_rows`` labelled documents.

    Without labels of both kinds the built-in insults and scale are used.
    """
    labelled = _labelled(docs, labels, labelled_rows)
    model = ToxicityModel()
    model.stems |= learn_stems(labelled)
    matcher_of = model.stems

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(matcher_of)
        for batch in batches:
            totals = [matcher.score(t)[0] for t in slice_texts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.float64()), batch.column("toxic")], names=["total", "toxic"])

    seen = labelled.mapInArrow(weigh, "total double, toxic int").toPandas()  # labelled_rows rows at most
    x, y = np.log1p(seen["total"].to_numpy(float)), (seen["toxic"].to_numpy() > 0).astype(float)
    at = np.array([model.offset, model.slope])
    start, design = at.copy(), np.stack([np.ones_like(x), x], axis=1)
    for _ in range(30):  # Newton steps of a logistic fit, held near the built-in scale
        p = 1 / (1 + np.exp(-design @ at))
        gradient = design.T @ (y - p) - (at - start)
        at = at + np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2), gradient).clip(-2, 2)
    model.offset, model.slope = float(at[0]), float(max(at[1], 0.1))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, weight, n_clauses) of every row, from its whole text only.

    ``score`` lies between 0 and 1. A NULL or empty text has no clause and gets the
    lowest score; repeated rows get equal ones.
    """
    held: dict[str, Matcher] = {}

    def compute(texts: list[str]) -> list[np.ndarray]:
        if not held:
            held["matcher"] = Matcher(model.stems)
        return _scores(texts, model, held["matcher"])

    return map_texts(docs, ["doc_id"], compute, FIELDS)
