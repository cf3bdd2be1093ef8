"""Language identification by averaged embeddings of hashed subwords.

Every run of three and of four bytes is a subword with its own embedding; a text's
average embedding goes through a linear softmax. Training is stochastic gradient
descent in numpy. As both layers are linear, scoring adds up one small row of
precomputed language scores for each subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.words import LOWER, text_bytes

BUCKETS = 1 << 16
WIDTH = 16
EPOCHS = 4
MAX_DOCUMENTS = 6_000
LEAST_DOCUMENTS = 50
CHUNK = 1 << 20
UNKNOWN = "und"

# Letters and bytes of letters beyond ASCII stay; all else parts words.
_LETTER = LOWER.copy()
_LETTER[:65] = 32
_LETTER[91:97] = 32
_LETTER[123:128] = 32


def subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of three and four bytes that start at each position, and which
    of them count: those without a gap inside and not wholly past the end."""
    b = np.concatenate([_LETTER[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
    three = b[:-3] * np.uint32(0x9E3779B1) + b[1:-2] * np.uint32(0x85EBCA77) + b[2:-1] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(0x27D4EB2F) + b[3:] * np.uint32(0x165667B1)
    buckets = np.stack([three, four])
    buckets ^= buckets >> np.uint32(15)
    buckets *= np.uint32(0x2C1B3C6D)
    counts = b[1:-2] != 32
    return (buckets >> np.uint32(16)).astype(np.int64), np.stack([counts, counts & (b[2:-1] != 32)])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row of language scores for each bucket
    bias: np.ndarray
    sharpness: float
    reject_below: float

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        seen = np.zeros(len(offsets) - 1)
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            for start in range(a, b, CHUNK):
                buckets, counts = subwords(data[start : min(b, start + CHUNK)])
                found = np.bincount(buckets[counts], minlength=BUCKETS) if b - a > BUCKETS else None
                total[i] += found @ self.scores if found is not None else self.scores[buckets[counts]].sum(axis=0)
                seen[i] += counts.sum()
        logits = (total / np.maximum(seen, 1)[:, None] + self.bias) * self.sharpness
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit(texts: pd.Series, languages: pd.Series, seed: int = 7) -> LanguageModel:
    """Train on four texts in five; set the sharpness of the probabilities and the
    rejection threshold on the fifth."""
    names = sorted(languages.unique())
    y = np.searchsorted(names, languages.to_numpy(str))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    layer = np.zeros((WIDTH, len(names)))
    bias = np.zeros(len(names))
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    bags = []
    for a, b in zip(offsets, offsets[1:]):
        buckets, counts = subwords(data[a:b])
        at, n = np.unique(buckets[counts], return_counts=True)
        bags.append((at, n / max(1, n.sum())))
    order = rng.permutation(len(y))
    kept, held = order[len(y) // 5 :], order[: len(y) // 5]
    layer += rng.normal(0, 0.1, layer.shape)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(kept):
            at, share = bags[i]
            hidden = share @ embedding[at]
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.02 * rate * error
            embedding[at] -= rate * len(at) ** 0.5 * share[:, None] * back
    model = LanguageModel(list(names), embedding @ layer, bias, 1.0, 0.0)
    if len(held):
        parts = [bags[i] for i in held]
        logits = np.stack([share @ model.scores[at] for at, share in parts]) + bias
        best = None
        for sharpness in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0):
            z = logits * sharpness
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            loss = -np.log(np.maximum(p[np.arange(len(held)), y[held]], 1e-9)).mean()
            if best is None or loss < best[0]:
                best = (loss, sharpness, p)
        model.sharpness = best[1]
        right = best[2].argmax(axis=1) == y[held]
        # The lowest probability above which at least 99 in 100 held-out answers are right.
        top = best[2].max(axis=1)
        ranked = np.argsort(-top)
        good = np.flatnonzero(np.cumsum(right[ranked]) >= 0.99 * np.arange(1, len(held) + 1))
        model.reject_below = float(top[ranked[good[-1]]]) if len(good) else 1.0
    return model


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          max_documents: int = MAX_DOCUMENTS) -> LanguageModel | None:
    """Fit on the whole texts of about ``max_documents`` documents picked by a hash of the id.

    Of a rare language about ``LEAST_DOCUMENTS`` are picked, or all if it has fewer, so that
    each language can be predicted. Rows without a language or a letter are left out; None
    if none is left.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    even = max_documents / max(1, sum(counts.values()))
    shares = docs.sparkSession.createDataFrame(
        [(lang, int(min(1.0, max(even, LEAST_DOCUMENTS / n)) * 1_000_000_000)) for lang, n in counts.items()], "lang string, share long")
    rows = usable.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000_000)) < F.col("share")).select("id", "text", "lang").toPandas()
    rows = rows.sort_values(["id", "text", "lang"])
    return fit(rows["text"], rows["lang"]) if len(rows) else None


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score and lang_sure.

    lang_pred is the likeliest language and lang_score its probability; lang_sure is
    false below the calibrated rejection threshold. A text that is null or has no
    letter is ``und`` with score 0, and so is every text without a model.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def guess(text: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang": [UNKNOWN] * len(text), "score": 0.0})
        p = shared.value.predict(*text_bytes(pa.array(text, pa.string())))
        return pd.DataFrame({"lang": np.array(shared.value.languages, object)[p.argmax(axis=1)], "score": p.max(axis=1)})

    guessed = docs.select(F.struct(*docs.columns).alias("doc"), letters.alias("letters"), guess(F.coalesce(text_col, F.lit(""))).alias("g"))
    score = F.when(F.col("letters"), F.col("g.score")).otherwise(0.0)
    return guessed.select(
        "doc.*", F.when(F.col("letters"), F.col("g.lang")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("lang_score"),
        (F.col("letters") & (score >= (model.reject_below if model else 1.0))).alias("lang_sure"))
