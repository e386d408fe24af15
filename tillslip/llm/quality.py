"""Document quality classification using boosted trees over full-text statistics.

The trees are trained on features from a bounded sample of labelled documents. Scoring runs row by row,
without a shuffle.
"""

import io
import string
from collections import Counter
from functools import partial
from math import log1p
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillslip.llm.batches import map_texts, iter_text_chunks
from tillslip.llm.boosting import BoostingConfig, Forest, fit_forest
from tillslip.llm.sampling import bounded_sample

# Lowercase, uppercase, digits, whitespace, prose punctuation, exclamation/question marks, other symbols, non-ASCII.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b"\"'(),-.:;",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Text features, as fractions of bytes, words or lines unless the name says otherwise.

    No feature depends on a language-specific word list.
    """

    lower_case: float
    upper_case: float
    digits: float
    white_space: float
    punctuation: float
    exclamations: float
    symbols: float
    beyond_ascii: float
    outside_prose: float
    byte_entropy: float
    log_words: float
    mean_word_bytes: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    log_words_per_line: float
    repeated_lines: float
    bytes_in_repeated_lines: float
    finished_lines: float


def _count_bytes_and_words(text: bytes) -> tuple[np.ndarray, Counter, int]:
    """Return byte frequencies, word frequencies and the number of consecutive word repeats."""
    byte_counts = np.zeros(256, np.int64)
    word_counts = Counter()
    n_repeats = 0
    previous_words = [b""]
    for chunk in iter_text_chunks(text):
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
        word_counts.update(words := chunk.split())
        previous_words = previous_words[-1:] + words
        n_repeats += sum(map(eq, words, previous_words))
    return byte_counts, word_counts, n_repeats


def text_statistics(text: bytes) -> TextStatistics:
    byte_counts, word_counts, n_repeats = _count_bytes_and_words(text)
    line_counts = Counter(filter(None, map(bytes.strip, io.BytesIO(text))))
    n_bytes, n_words, n_lines = (
        max(total, 1) for total in (len(text), word_counts.total(), line_counts.total())
    )
    ratios = (_BYTE_CLASS_MATRIX @ byte_counts / n_bytes).tolist()
    byte_probs = byte_counts[byte_counts > 0] / n_bytes
    _, upper_case, digits, white_space, _, exclamations, symbols, _ = ratios
    return TextStatistics(
        *ratios,
        outside_prose=upper_case + digits + exclamations + symbols,
        byte_entropy=float(-(byte_probs * np.log2(byte_probs)).sum()),
        log_words=log1p(word_counts.total()),
        mean_word_bytes=len(text) * (1 - white_space) / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=(max(word_counts.values(), default=1) - 1) / n_words,
        doubled_words=n_repeats / n_words,
        log_words_per_line=log1p(word_counts.total() / n_lines),
        repeated_lines=(line_counts.total() - len(line_counts)) / n_lines,
        bytes_in_repeated_lines=sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        )
        / n_bytes,
        finished_lines=sum(
            count for line, count in line_counts.items() if line[-1] in b'.?!"'
        )
        / n_lines,
    )


def _batch_statistics(texts: list[bytes]) -> list[TextStatistics]:
    return [text_statistics(text) for text in texts]


def _score_texts(forest: Forest, texts: list[bytes]) -> np.ndarray:
    return forest.probabilities(
        np.reshape(_batch_statistics(texts), (-1, len(TextStatistics._fields)))
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 30_000,
    settings: BoostingConfig = BoostingConfig(),
    label: str = "quality",
    text: str = "text",
    id_column: str = "doc_id",
) -> Forest:
    """Train a binary classifier on a sample of at most ``sample_size`` labelled documents.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Duplicate ids count
    once, using the highest label. With no training data, the model scores every text 0.5.
    """
    valid_labels = labels.filter(
        F.col(label).cast("double").isin(0, 1) & F.col(id_column).isNotNull()
    )
    sample = bounded_sample(valid_labels, id_column, sample_size).groupBy(
        F.col(id_column).alias("id")
    )
    sample = sample.agg(F.max(F.col(label).cast("double")).alias("label"))
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text).alias("text")
    ).join(F.broadcast(sample), "id")
    statistics = map_texts(
        documents.sparkSession, "text", _batch_statistics, pa.list_(pa.float64())
    )
    grouped_features = texts.select("id", "label", statistics.alias("values")).groupBy(
        "id", "label"
    )
    examples = (
        grouped_features.agg(F.min("values").alias("values")).toArrow().sort_by("id")
    )
    features = (
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextStatistics._fields))
    )
    return fit_forest(features, examples["label"].to_numpy(), settings)


def with_quality_score(
    documents: DataFrame, forest: Forest, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1.

    Null is scored as empty text, whose features are all 0, and long texts are not truncated. All rows
    are preserved, and identical texts get the same score. Empty input returns an empty DataFrame. An
    existing ``score`` column is overwritten.
    """
    score = map_texts(
        documents.sparkSession, text, partial(_score_texts, forest), pa.float64()
    )
    return documents.withColumn("score", score)
