"""Toxicity as an ordered severity, predicted from a few telling terms.

The model is a cumulative-link (proportional odds) regression. Grades 0 to K
share one weight per term, and K ordered thresholds cut the weighted sum::

    P(grade >= k) = sigmoid(score - threshold_k),    k = 1 .. K

The expected severity is the sum of these probabilities. A text's terms are
its lower-cased words and the first letters of longer words, which catch
inflected forms; a term counts once per text, however long the text is.

Fitting takes a bounded sample of labelled texts (``max_rows``); scoring reads
every text in full. A null or empty text has no terms and gets the severity of
a text without telling terms, which is clean unless most labelled texts are
toxic. Labels that are null, or belong to no text, are left out; repeated
labels count repeatedly. Without any toxic label every text is clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from playerlens.llm.common import stored

START_LETTERS = 4
MAX_TERMS = 4096
ROWS_AT_ONCE = 500
_WORD = re.compile(r"[^\W\d_]+")

# A toxic text is graded by how many different telling terms it holds.
GRADE_TERMS = (0, 3, 6)


def terms(text: str | None) -> set[str]:
    """Distinct words, and ``abcd*`` for words that go on after ``abcd``."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words | {w[:START_LETTERS] + "*" for w in words if len(w) > START_LETTERS}


@F.pandas_udf(T.ArrayType(T.StringType()))
def _terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for at in range(0, len(texts), ROWS_AT_ONCE):
            yield texts.iloc[at : at + ROWS_AT_ONCE].map(lambda t: list(terms(t)))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def probabilities(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k = 1 .. K."""
        score = sum(self.weights.get(t, 0.0) for t in terms(text))
        return _sigmoid(score - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(labelled: DataFrame, least_texts: int = 5, least_lift: float = 4.0, limit: int = MAX_TERMS) -> DataFrame:
    """Terms much more frequent among toxic texts than among others, or the reverse.

    ``labelled`` has ``terms`` and ``toxic`` (0 or 1)."""
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")).first()
    toxic, clean = (totals["toxic"] or 0) + 1, totals["all"] - (totals["toxic"] or 0) + 1
    counted = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    lift = ((F.col("bad") + 0.5) / toxic) / ((F.col("n") - F.col("bad") + 0.5) / clean)
    return (
        counted.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_texts)
        .withColumn("lift", F.log(lift))
        .where(F.abs("lift") >= float(np.log(least_lift)))
        .orderBy(F.desc(F.abs("lift") * F.sqrt("n")), "term")
        .limit(limit)
    )


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, n_terms: int, n_grades: int, ridge: float = 0.1, steps: int = 400):
    """Weights and ordered thresholds by penalised maximum likelihood.

    ``rows`` holds the term numbers of each text. Thresholds are a start and
    positive gaps, so they stay in order."""
    text_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    term_of = np.concatenate([*rows, np.array([], dtype=np.int64)]).astype(np.int64)
    share = [np.clip((grades >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, n_grades + 1)]
    first = np.log((1 - share[0]) / share[0])
    params = np.concatenate([np.zeros(n_terms), [first], np.zeros(n_grades - 1)])
    moment, scale = np.zeros_like(params), np.zeros_like(params)
    size = max(len(rows), 1)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_terms], np.exp(params[n_terms + 1 :])
        cuts = params[n_terms] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(text_of, weights[term_of], minlength=len(rows))
        above = np.hstack([np.ones((len(rows), 1)), _sigmoid(score[:, None] - cuts), np.zeros((len(rows), 1))])
        slope = above * (1 - above)
        at = np.arange(len(rows))
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        # Derivative of -log P(grade) by the score, and by the two cuts around the grade.
        by_score = -(slope[at, grades] - slope[at, grades + 1]) / chance
        by_cut = np.zeros(n_grades + 2)
        np.add.at(by_cut, grades, slope[at, grades] / chance)
        np.add.at(by_cut, grades + 1, -slope[at, grades + 1] / chance)
        cuts_slope = by_cut[1 : n_grades + 1]
        tail = np.cumsum(cuts_slope[::-1])[::-1]
        grad = np.concatenate(
            [np.bincount(term_of, by_score[text_of], minlength=n_terms) + ridge * weights, [tail[0]], tail[1:] * gaps]
        ) / size
        moment, scale = 0.9 * moment + 0.1 * grad, 0.99 * scale + 0.01 * grad**2
        params = params - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    cuts = params[n_terms] + np.concatenate([[0], np.cumsum(np.exp(params[n_terms + 1 :]))])
    return params[:n_terms], cuts


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000) -> SeverityModel:
    """Fit the model on at most about ``max_rows`` labelled texts, chosen by a hash of the id.

    ``labels`` has the id and ``toxic`` (0 or 1). Toxic texts are graded by their telling terms."""
    known = labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
    total = known.count()
    if total > max_rows:
        known = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    chosen = texts.join(F.broadcast(known), "_id").select("toxic", _terms("text").alias("terms"))
    labelled = stored(chosen, "labelled")

    telling = {r["term"]: (i, r["lift"]) for i, r in enumerate(telling_terms(labelled).collect())}

    @F.pandas_udf("array<int>")
    def numbers(found: pd.Series) -> pd.Series:
        return found.map(lambda row: [telling[t][0] for t in row if t in telling])

    sample = labelled.select("toxic", numbers("terms").alias("numbers")).toArrow()
    rows = [np.array(found, dtype=np.int64) for found in sample["numbers"].to_pylist()]
    signs = np.array([lift > 0 for _, lift in telling.values()], dtype=np.int64)
    hits = np.array([signs[r].sum() for r in rows], dtype=np.int64)
    grades = np.where(sample["toxic"].to_numpy() > 0, np.searchsorted(GRADE_TERMS, hits, side="right"), 0).astype(np.int64)
    if not grades.any():
        return SeverityModel({}, (40.0,) * len(GRADE_TERMS))
    weights, cuts = fit_ordinal(rows, grades, len(telling), len(GRADE_TERMS))
    return SeverityModel({t: float(weights[i]) for t, (i, _) in telling.items()}, tuple(map(float, cuts)))


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct of ``severity`` (expected grade) and ``toxic`` (more likely graded than clean)."""

    @F.pandas_udf("severity double, toxic boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = [model.probabilities(t) for t in texts]
            yield pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [bool(c[0] >= 0.5) for c in chances]})

    return score(text)
