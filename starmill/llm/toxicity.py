"""A toxicity classifier by compression distance.

A text is compressed by two codes, one fitted to toxic and one to ordinary
text.  Either codes each word by the most telling span in it, or by the one
symbol for words without any.  The difference of both lengths is the text's
distance: every suspicious word adds the bits that the toxic code saves on it,
and every other word takes off a little, so a text is toxic by how much speaks
for it relative to its length.  The threshold between the classes is calibrated
on the labelled texts.

Lengths are those of an ideal entropy coder, the negative logarithm of each
symbol's share.  A real coder would round them and add fixed costs that hide
what a single word saves.

A span is telling if more toxic texts hold it than chance explains, given how
many spans there are to choose from.  How rare it is overall, and whether
ordinary texts hold it too, only decides how many bits it is worth.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches, written

SPAN_CHARS = 5
# Words whose symbols one task remembers.
REMEMBERED_WORDS = 400_000
# The symbol of words without a telling span.
OTHER = ""


def spans(word: str) -> set[str]:
    """All stretches of SPAN_CHARS characters of a word between blanks; a shorter one is a span as a whole."""
    word = f" {word} "
    return {word[k : k + SPAN_CHARS] for k in range(max(1, len(word) - SPAN_CHARS + 1))}


class Symbols(dict[str, str]):
    """The symbol of each word: its span with the highest of the given lifts."""

    def __init__(self, lifts: dict[str, float]) -> None:
        super().__init__()
        self.lifts = lifts

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = [span for span in spans(word) if span in self.lifts]
        self[word] = symbol = max(found, key=lambda span: (self.lifts[span], span), default=OTHER)
        return symbol

    def of(self, text: str) -> Iterator[str]:
        return map(self.__getitem__, text.lower().split())


class Model:
    """The telling spans' lifts, the bits that the toxic code saves on each symbol, and the calibrated threshold."""

    def __init__(self, lifts: dict[str, float], saved: dict[str, float], threshold: float) -> None:
        self.symbols, self.saved, self.threshold = Symbols(lifts), saved, threshold

    def distances(self, texts: Iterable[str | None]) -> Iterator[float]:
        """How many bits shorter the toxic code makes each text than the ordinary one."""
        for text in texts:
            yield float(sum(map(self.saved.__getitem__, self.symbols.of(text or ""))))

    def score(self, distance: float) -> float:
        """From 0 to 1; one half at the threshold."""
        return float(1 / (1 + np.exp(-np.clip(distance - self.threshold, -30, 30))))


def toxicity_scores(rows: DataFrame, text: Column, model: Model) -> DataFrame:
    """``rows`` with ``score`` added: from 0 to 1, toxic from one half on.

    Whole texts are scored.  Null counts as empty, and an empty text holds
    nothing toxic.  An existing column called ``score`` is replaced.
    """
    return _added(rows, text, "score", lambda texts: map(model.score, model.distances(texts)))


def _added(rows: DataFrame, text: Column, name: str, values: Callable[[Iterable[str | None]], Iterable[float]]) -> DataFrame:
    names = [c for c in rows.columns if c.lower() not in (name, "_text")]
    given = rows.select(text.alias("_text"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_text").withColumn(name, F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array(list(values(batch.column(0).to_pylist())), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], names=[*batch.schema.names[1:], name])

    return given.mapInArrow(add, schema)


def _counts(sample: DataFrame, symbols_of: Callable[[str], Iterable[str]]) -> DataFrame:
    """How often toxic and ordinary texts have each symbol."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ordinary, toxic = Counter(), Counter()
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                (toxic if label == 1 else ordinary).update(symbols_of(text))
            names = list(ordinary | toxic)
            columns = [pa.array(names, pa.string()), *[pa.array([found[name] for name in names], pa.int64()) for found in (toxic, ordinary)]]
            yield pa.RecordBatch.from_arrays(columns, names=["symbol", "toxic", "ordinary"])

    found = sample.select("label", "text").mapInArrow(count, "symbol string, toxic long, ordinary long")
    return found.groupBy("symbol").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _text_spans(text: str) -> set[str]:
    return set().union(*map(spans, set(text.lower().split())))


def _evidence(toxic_texts: int, ordinary_texts: int) -> Column:
    """The log-likelihood ratio of a span's shares in both classes against one common share."""
    share = (F.col("toxic") + F.col("ordinary")) / F.lit(toxic_texts + ordinary_texts)

    def part(count: Column, texts: int, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / (texts * expected))).otherwise(0.0)

    sides = [(F.col("toxic"), toxic_texts), (F.col("ordinary"), ordinary_texts)]
    return sum((part(count, n, share) + part(n - count, n, 1 - share) for count, n in sides), F.lit(0.0))


def train(sample: DataFrame) -> Model:
    """A model learned from (id, label, text) rows; label 1 is toxic.

    Spans and words are counted on the cluster; only the telling spans come to
    the driver, and each sample text's distance.  Without texts of either class
    every text scores below one half.
    """
    sample = written(sample, "toxicity-sample")
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_texts, ordinary_texts = size.get(1, 0), size.get(0, 0)
    if not toxic_texts or not ordinary_texts:
        return Model({}, {OTHER: 0.0}, threshold=np.inf)
    counted = written(_counts(sample, _text_spans), "toxicity-spans")
    telling = counted.where(F.col("toxic") / toxic_texts > F.col("ordinary") / ordinary_texts).where(
        _evidence(toxic_texts, ordinary_texts) > math.log(max(2, counted.count()))
    )
    lifts = {r["symbol"]: _lift(r["toxic"], toxic_texts, r["ordinary"], ordinary_texts) for r in telling.collect()}
    uses = {r["symbol"]: (r["toxic"], r["ordinary"]) for r in _counts(sample, Symbols(lifts).of).collect()}
    toxic_words, ordinary_words = (sum(use[k] for use in uses.values()) for k in (0, 1))
    saved = {}
    for symbol in (OTHER, *lifts):
        toxic, ordinary = uses.get(symbol, (0, 0))
        saved[symbol] = _lift(toxic, toxic_words, ordinary, ordinary_words)
    model = Model(lifts, saved, threshold=np.inf)
    scored = _added(sample.select("label", "text"), F.col("text"), "distance", model.distances)
    return Model(lifts, saved, _threshold([(r["distance"], r["label"]) for r in scored.select("distance", "label").collect()]))


def _lift(toxic: int, all_toxic: int, ordinary: int, all_ordinary: int) -> float:
    """The binary logarithm of how much larger a share is in toxic text."""
    return math.log2((toxic + 0.5) / (all_toxic + 1)) - math.log2((ordinary + 0.5) / (all_ordinary + 1))


def _threshold(distances: list[tuple[float, int]]) -> float:
    """The distance from which texts count as toxic with the fewest errors, in the middle of its gap.

    It is above 0, the distance of an empty text.
    """
    above = Counter((d, label) for d, label in distances if d > 0)
    values = [0.0, *sorted({d for d, _ in above})]
    best, errors = values[-1] + 1, sum(n for (_, label), n in above.items() if label == 1)
    least = errors
    for low, high in zip(values[-2::-1], values[:0:-1]):
        errors += above[high, 0] - above[high, 1]
        if errors <= least:
            best, least = (low + high) / 2, errors
    return best
