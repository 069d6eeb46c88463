"""Text quality scores by boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import map_texts
from tickerlake.llm.boosting import Trees, fit

# Most labelled documents that the trees are fitted on, those with the lowest
# hash of their id.  Their statistics, a few MB, are all that the driver gets.
SAMPLE = 20_000

UPPER, LOWER, DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
SIGNS = [ord(c) for c in "!|#%&*$<>{}=_"]
STOPS = [ord(c) for c in ".,;:?"]


def statistics(text: bytes) -> list[float]:
    """What the trees see of a text: size, letters and signs, variety of its
    words, word pairs and lines.  An empty text has zeros."""
    words = text.split()
    if not words:
        return [0.0] * 21
    n, size = len(words), len(text)
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = of_byte[of_byte > 0] / size
    times = Counter(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    sizes = np.fromiter(map(len, words), np.int64, n)
    top = times.most_common(2)
    return [
        np.log1p(n), sizes.mean(), sizes.std(), sizes.max(), (sizes <= 3).mean(),
        of_byte[UPPER].sum() / size, of_byte[LOWER].sum() / size, of_byte[DIGIT].sum() / size, of_byte[128:].sum() / size,
        of_byte[SIGNS].sum() / size, of_byte[STOPS].sum() / n, of_byte[124] / n, of_byte[33] / n,
        -(share * np.log2(share)).sum(),
        len(times) / n, top[0][1] / n, len(set(zip(words, words[1:]))) / max(n - 1, 1),
        len(set(lines)) / len(lines), n / len(lines), sum(x.rstrip()[-1:] in b".!?" for x in lines) / len(lines),
        len(times) / np.sqrt(n),
    ]


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE) -> Trees:
    """Trees fitted on the statistics of at most ``sample`` labelled documents.

    Rows without a label or id don't count; several labels of one document
    are averaged, and a half counts as 1.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    found = map_texts(rows, ["_id", "_label"], "_text", "x array<double>", lambda texts: [pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))])
    got = sorted((r._id, r._label, r.x) for r in found.collect())
    return fit(np.array([r[2] for r in got]).reshape(len(got), -1 if got else 1), np.array([r[1] for r in got], float))


def quality_scores(docs: DataFrame, trees: Trees, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of each document and its ``score`` from 0 to 1; higher
    means that label 1 is likelier.  NULL texts score as empty ones."""
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def score(texts: list[bytes]) -> list[pa.Array]:
        return [pa.array(model.value.score(np.array([statistics(t) for t in texts])), pa.float64())]

    return map_texts(docs, columns, text, "score double", score)
