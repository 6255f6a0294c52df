"""Languages of texts that may mix several.

Each language has the likelihood of every three-letter sequence, hashed to a fixed
number of cells. A text is taken as a mixture: expectation maximisation finds the
share of each language, and a language joins the set only if the likelihood rises
by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 14
TRAINING_TEXTS = 2000
STEPS, TOLERANCE = 30, 1e-3
UNDETERMINED = "und"
RESULT = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the lower-cased text's letters, each with its two neighbours, and how often each occurs."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    counts = np.bincount((mixed >> np.uint32(18))[letter[1:-1]], minlength=CELLS)
    cells = np.flatnonzero(counts)
    return cells, counts[cells]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            cells, counts = letter_sequences(text)
            totals.setdefault(lang, np.zeros(CELLS, np.int64))[cells] += counts
        for lang, counts in totals.items():
            cells = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(cells), "cell": cells, "n": counts[cells]})


class LanguageModel:
    """Likelihoods of letter sequences: one row per cell, one column per language."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        smoothed = counts + 0.5
        self.langs, self.likelihood = langs, smoothed / smoothed.sum(axis=0)

    def _shares(self, likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """The likeliest shares of the given languages, and the log likelihood."""
        total = counts.sum()
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(STEPS):
            old, shares = shares, shares * ((counts / (likelihood @ shares)) @ likelihood) / total
            if abs(shares - old).max() < TOLERANCE:
                break
        return shares, float(counts @ np.log(likelihood @ shares))

    def mixture(self, text: str | None, penalty: float) -> list[tuple[str, float]]:
        """Languages and shares, largest first; none if the text has no letter.

        ``penalty`` is what each further language must add to the log likelihood,
        in units of the log of the number of letters.
        """
        cells, counts = letter_sequences(text)
        if not len(cells) or not self.langs:
            return []
        likelihood = self.likelihood[cells]
        single = counts @ np.log(likelihood)
        chosen, best, shares = [int(single.argmax())], single.max(), np.ones(1)
        price = penalty * np.log(counts.sum() + 1)
        if len(self.langs) > 1 and self._shares(likelihood, counts)[1] > best + price:
            while len(chosen) < len(self.langs):
                trials = [(self._shares(likelihood[:, [*chosen, i]], counts), i) for i in range(len(self.langs)) if i not in chosen]
                (trial, reached), added = max(trials, key=lambda t: t[0][1])
                if reached <= best + price:
                    break
                chosen, best, shares = [*chosen, added], reached, trial
        return sorted(((self.langs[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))


def train(labelled: DataFrame, *, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from ``labelled(doc_id, text, lang)``, about ``texts_per_language`` texts of each language.

    The texts are chosen by a hash of ``doc_id``. Rows without a language or text
    are left out; with no others, the model knows no language.
    """
    labelled = labelled.selectExpr("doc_id", "string(text) AS text", "string(lang) AS lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs = sorted(sizes)
    counts = np.zeros((CELLS, len(langs)))
    if langs:
        share = F.create_map(*(F.lit(x) for lang in langs for x in (lang, min(1.0, texts_per_language / sizes[lang]))))
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        totals = chosen.select("lang", "text").mapInArrow(_count, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
        found = totals.toPandas()
        counts[found["cell"], np.searchsorted(langs, found["lang"])] = found["n"]
    return LanguageModel(langs, counts)


def identify(documents: DataFrame, model: LanguageModel, *, penalty: float = 3.0) -> DataFrame:
    """Each text's languages: ``doc_id``, the main one (``lang_pred``), its share (``score``) and all ``languages``.

    Takes ``documents(doc_id, text)`` and reads nothing else. A text that is null
    or has no letter is undetermined (``und``, score 0, no languages). Repeated
    rows each get a result; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for batch in batches:
            found = [model.mixture(text, penalty) for text in batch.column("text").to_pylist()]
            main = [languages[0] if languages else (UNDETERMINED, 0.0) for languages in found]
            columns = [
                batch.column("doc_id"),
                pa.array([lang for lang, _ in main], pa.string()),
                pa.array([min(1.0, score) for _, score in main], pa.float64()),
                pa.array([[{"lang": lang, "share": s} for lang, s in languages] for languages in found], share),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])

    return documents.selectExpr("doc_id", "string(text) AS text").mapInArrow(run, RESULT)


def name_languages(documents: DataFrame, model: LanguageModel, *, penalty: float = 3.0) -> DataFrame:
    """``documents`` with the main language of each text in ``lang``, without those that have no letter; all else stays as it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.mixture(text, penalty) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("lang")
            named = pa.array([languages[0][0] if languages else None for languages in found], batch.schema.field(at).type)
            columns = [*batch.columns[:at], named, *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(named.is_valid())

    documents = documents.withColumn("text", F.col("text").cast("string")).withColumn("lang", F.col("lang").cast("string"))
    return documents.mapInArrow(run, documents.schema)
