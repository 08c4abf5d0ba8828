"""Language identification with a recurrent network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.gru import ByteGRU
from postpulse.llm.words import as_bytes, text_slices

#: Bytes that the network reads in one go; longer texts are read in several pieces.
PIECE = 128
#: Most different texts to learn from for each language, and characters taken of each.
TRAINING_DOCS = 1024
TRAINING_CHARS = 256

def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as columns of PIECE bytes, and how many columns each text has."""
    counts = np.array([-(-len(t) // PIECE) for t in texts], dtype=np.int64)
    padded = b"".join([t.ljust(n * PIECE, b"\0") for t, n in zip(texts, counts.tolist())])
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, PIECE).T, counts


def train_language_model(labelled: DataFrame, max_docs: int = TRAINING_DOCS, steps: int = 250) -> tuple[list[str], ByteGRU]:
    """Learns from the columns text and lang: the languages and the network.

    Takes at most `max_docs` different texts of each language, those with the
    smallest hashes, and a stretch of each text from anywhere in it. So a rare
    language is learned, too, and copies count once. Rows without label or letters
    are left out. Without any row there are no languages.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("text", "lang")
    start = F.pmod(order, F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1)).cast("bigint")).cast("int") + 1
    rows = rows.select("lang", F.substring("text", start, F.lit(TRAINING_CHARS)).alias("text"), order.alias("order"))
    # Hashes are spread evenly, so about twice as many texts as needed lie below this bound.
    bound = F.lit(2.0**65 * max_docs) / F.approx_count_distinct("order") - 2.0**63
    bounds = rows.groupBy("lang").agg(bound.alias("bound"))
    lowest = rows.join(F.broadcast(bounds), "lang").where(F.col("order").cast("double") <= F.col("bound"))
    found = lowest.groupBy("lang", "order").agg(F.min("text").alias("text")).collect()
    by_language: dict[str, list] = {}
    for row in sorted(found, key=lambda row: (row.order, row.lang)):
        by_language.setdefault(row.lang, []).append(row)
    sample = [row for own in by_language.values() for row in own[:max_docs]]
    languages = sorted({row.lang for row in sample})
    model = ByteGRU(max(1, len(languages)))
    if languages:
        data, counts = _pieces([row.text.encode() for row in sample])
        labels = np.repeat([languages.index(row.lang) for row in sample], counts)
        full = (data > 0).mean(axis=0) > 0.5
        full = full if len(np.unique(labels[full])) == len(languages) else np.ones(len(labels), dtype=bool)
        model.train(data[:, full], labels[full], steps)
    return languages, model


def predict_language(docs: DataFrame, languages: list[str], model: ByteGRU) -> DataFrame:
    """Adds the struct `language` (lang, score) to each row, packed as the struct `row`.

    Every byte of the text gets odds for each language; lang has the highest
    mean odds, and score is that mean. A null text, one without letters, and any
    text when there are no languages is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((languages, model))
    kind = pa.struct({"lang": pa.string(), "score": pa.float64()})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, network = shared.value
        found = []
        for start, end in text_slices(texts):
            own = [t if t and names and any(map(str.isalpha, t.decode())) else b"" for t in as_bytes(texts[start:end])]
            data, counts = _pieces(own)
            sums = np.zeros((data.shape[1] + 1, len(names) or 1))
            for at in range(0, data.shape[1], 4096):
                part = data[:, at : at + 4096]
                odds = network.probabilities(part)
                odds *= (part > 0)[:, None, :]
                sums[at + 1 : at + 1 + part.shape[1]] = odds.sum(axis=0).T
            totals = np.diff(np.cumsum(sums, axis=0)[np.r_[0, np.cumsum(counts)]], axis=0)
            for text, total in zip(own, totals):
                best = int(total.argmax())
                score = float(min(1.0, total[best] / total.sum())) if text else 0.0
                found.append({"lang": names[best] if text else "und", "score": score})
        return pa.array(found, kind)

    return docs.select(F.struct("*").alias("row")).withColumn("language", predict("row.text"))
