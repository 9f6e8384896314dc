"""Language identification by words first, then by shorter and shorter letter groups.

A word seen in training is scored by its log frequency in each language.  An
unseen word falls back to its groups of four letters; if none of them is known,
to groups of three, two and one.
"""

from __future__ import annotations

import pickle
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.session import stored

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GROUP = 4


def letter_groups(word: str, size: int) -> list[str]:
    marked = f" {word} " if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LogShares:
    """Smoothed log frequencies: one row of ``scores`` for each entry, one column for each language."""

    rows: dict[str, int]
    scores: np.ndarray

    def __getstate__(self) -> tuple[str, np.ndarray]:
        """Entries travel as one text: pickling them one by one takes far more memory."""
        return "\n".join(self.rows), self.scores

    def __setstate__(self, state: tuple[str, np.ndarray]) -> None:
        entries, self.scores = state
        self.rows = {entry: row for row, entry in enumerate(entries.split("\n") if entries else [])}

    @classmethod
    def count(cls, entries: Iterable[Iterable[str]], counts: np.ndarray) -> LogShares:
        """Each row of ``counts`` counts for all of its ``entries``, which may repeat."""
        rows: dict[str, int] = {}
        places, owners = array("i"), array("i")
        for owner, own in enumerate(entries):
            for entry in own:
                places.append(rows.setdefault(entry, len(rows)))
                owners.append(owner)
        scores = np.zeros((len(rows), counts.shape[1]), np.float32)
        for column, n in enumerate(counts.T):
            totals = np.bincount(places, n[owners], len(rows)) if rows else np.zeros(0)
            scores[:, column] = np.log((totals + 0.5) / (totals.sum() + 0.5 * len(rows)))
        return cls(rows, scores)


@dataclass
class LanguageModel:
    """Scores of words and, by length, of letter groups, in the order of ``languages``."""

    languages: list[str]
    words: LogShares
    groups: list[LogShares]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """Build a model from the columns ``language``, ``word`` and ``n``."""
        languages = sorted(counts["language"].unique())
        columns = np.searchsorted(languages, counts["language"]) if languages else []
        table = np.zeros((len(counts), len(languages)))
        table[np.arange(len(counts)), columns] = counts["n"]
        groups = [LogShares.count((letter_groups(word, size) for word in counts["word"]), table)
                  for size in range(1, LONGEST_GROUP + 1)]
        return cls(languages, LogShares.count(([word] for word in counts["word"]), table), groups)

    def back_off(self, word: str) -> np.ndarray:
        """Mean score of the longest letter groups of which any is known."""
        for size in range(LONGEST_GROUP, 0, -1):
            level = self.groups[size - 1]
            known = [level.rows[g] for g in letter_groups(word, size) if g in level.rows]
            if known:
                return level.scores[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def predictor(self):
        """A function from a text to its language and the probability of that language."""
        row_of, scores = self.words.rows, self.words.scores
        back_off = lru_cache(100_000)(self.back_off)

        def predict(text: str | None) -> tuple[str, float]:
            words = LETTERS.findall((text or "").lower())
            # \w also holds numerals such as the half sign, which are no letters.
            if not self.languages or not any(c.isalpha() for word in words for c in word):
                return UNKNOWN, 0.0
            rows = [row_of.get(word, -1) for word in words]
            seen = np.array(rows)
            total = scores[seen[seen >= 0]].sum(axis=0, dtype=np.float64)
            for word, row in zip(words, rows):
                if row < 0:
                    total = total + back_off(word)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            return self.languages[best], float(chance[best] / chance.sum())

        return predict


def learn_languages(docs: DataFrame, language: str = "lang", sample: int = 20_000, vocabulary: int = 50_000) -> bytes:
    """Fit a model on about ``sample`` different texts whose ``language`` is not null.

    The sample is chosen by a hash of the text, and repeated rows count once.  Words are counted by Spark; one
    task builds the model from the ``vocabulary`` most frequent words of each
    language, and the driver receives it pickled: the bytes of a
    ``LanguageModel``.  Without labelled documents, the model answers ``und``
    to every text.
    """
    labelled = docs.select(F.col(language).alias("language"), "text").where("language IS NOT NULL AND text IS NOT NULL")
    texts = labelled.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    if not texts:
        return pickle.dumps(LanguageModel.from_counts(pd.DataFrame({"language": [], "word": [], "n": []})))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**31)) < int(2**31 * min(1.0, sample / texts))).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for name, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                counts.update((name, word) for word in LETTERS.findall(text.lower()))
            names, words = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                ["language", "word", "n"])

    counts = stored(chosen.mapInArrow(count, "language string, word string, n long").groupBy("language", "word").agg(
        F.sum("n").alias("n")), "word-counts")
    names = [r["language"] for r in counts.select("language").distinct().collect()]
    if not names:  # no labelled text in the sample has a word
        return pickle.dumps(LanguageModel.from_counts(pd.DataFrame({"language": [], "word": [], "n": []})))
    known = reduce(DataFrame.unionByName, [
        counts.where(F.col("language") == name).orderBy(F.desc("n"), "word").limit(vocabulary) for name in names])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.Table.from_batches(batches).to_pandas()
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(LanguageModel.from_counts(words))], pa.binary())})

    return bytes(known.coalesce(1).mapInArrow(build, "model binary").first()["model"])


def identify_languages(docs: DataFrame, model: bytes, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), or so ``names``, to ``docs``, judging whole texts.

    ``model`` comes from ``learn_languages``.  A null text or one without any letter is ``und`` with score 0.  Columns of
    those names that ``docs`` already has are replaced.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # bounded by the vocabulary of the model
    kept = [c for c in docs.columns if c not in names]
    fields = ", ".join(f"`{column}` {kind}" for column, kind in docs.select(*kept).dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = pickle.loads(shared.value).predictor()
        for batch in batches:
            found = [predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names, *names])

    return docs.select(*kept).mapInArrow(run, f"{fields}, `{names[0]}` string, `{names[1]}` double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predictions for all documents from a model fitted on those not held out."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose language is recognised with probability ``least`` or more, columns unchanged."""
    model = learn_languages(docs)
    free = "judged"
    while any(column.startswith(free) for column in docs.columns):
        free += "_"
    language, score = f"{free}_language", f"{free}_score"
    judged = identify_languages(docs, model, (language, score))
    return judged.where((F.col(language) != UNKNOWN) & (F.col(score) >= least)).select(*docs.columns)
