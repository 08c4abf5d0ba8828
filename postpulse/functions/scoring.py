"""Sentiment scores by a model of one's own."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.sentiment import MAX_CLASS, sentences

#: Gives each sentence of a list a class from 0 (very negative) to 4 (very positive).
Classifier = Callable[[list[str]], Sequence[int]]


def model_score(text: str | Column, load: Callable[[], Classifier]) -> Column:
    """Length-weighted mean class of a text's sentences; null when it has none.

    `load` returns the classifier. It runs once for each task, not for each row, and
    the classifier gets the sentences of many texts at once. Classes outside 0 to 4
    are an error.
    """

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classify = load()
        for texts in batches:
            counts = np.array([0 if own is None else len(own) for own in texts], dtype=np.int64)
            every = [sentence for own in texts if own is not None for sentence in own]
            classes = np.asarray(classify(every) if every else [], dtype=np.float64)
            if len(classes) != len(every) or not ((classes >= 0) & (classes <= MAX_CLASS)).all():
                raise ValueError(f"the classifier must give each sentence a class from 0 to {MAX_CLASS}")
            lengths = np.array([len(sentence) for sentence in every], dtype=np.float64)
            own = np.repeat(np.arange(len(texts)), counts)
            total = np.bincount(own, lengths, len(texts))
            weighted = np.bincount(own, lengths * classes, len(texts))
            yield pd.Series([w / n if n else None for w, n in zip(weighted, total)], dtype="object").astype("Float64")

    return F.pandas_udf(score, "double")(sentences(text))
