"""Compression-based language identification: predict the language whose model gives the shortest code length.

Tasks count byte n-grams in a bounded sample, and Spark aggregates the counts. The trained context trees
then score each full text row by row, without a shuffle.
"""

from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.batches import limit_batch_bytes, map_texts
from tillslip.llm.columns import null_to_empty
from tillslip.llm.context_tree import (
    MAX_ORDER,
    TreeLevel,
    code_lengths,
    gram_mask,
    build_context_tree,
)
from tillslip.llm.sampling import bounded_sample

UNDETERMINED = "und"

# This byte never occurs in UTF-8. It separates texts, provides context for their first bytes, and is not scored.
_PADDING = 0xFF
_WINDOW_BYTES = 1 << 21
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "code_bits": pa.float64()}
)


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, list[TreeLevel]]


def _iter_ngram_windows(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield, per window, the n-gram at each byte, the slice of texts covered, and their offsets in the window."""
    padding = bytes([_PADDING]) * 7
    joined = padding.join([b"", *texts, b""])
    offsets = np.cumsum([0, *(len(text) + len(padding) for text in texts)])
    last_eight_bytes = np.ndarray(offsets[-1], ">i8", joined, strides=(1,))
    for start in range(0, offsets[-1], _WINDOW_BYTES):
        end = min(start + _WINDOW_BYTES, offsets[-1])
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield last_eight_bytes[start:end] & gram_mask(order), text_slice, np.maximum(
            offsets[text_slice] - start, 0
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            for ngrams, _, _ in _iter_ngram_windows(texts, order):
                distinct, counts = np.unique(
                    ngrams[ngrams & 0xFF != _PADDING], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(distinct)),
                        "gram": distinct,
                        "count": counts,
                    }
                )


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 3,
    documents_per_language: int = 2000,
    max_grams: int = 1_000_000,
    text: str = "text",
    lang: str = "lang",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Train context trees of up to ``order`` bytes on ``documents_per_language`` sampled full texts per language.

    The model keeps the ``max_grams`` most frequent n-grams, which bounds the data collected and sent to
    tasks. Rows without a language or text are ignored. Empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    limit_batch_bytes(documents.sparkSession)
    sample = bounded_sample(
        documents.filter(F.col(lang).isNotNull()),
        id_column,
        documents_per_language,
        per=lang,
    )
    texts = sample.select(
        F.col(lang).cast("string").alias("lang"),
        null_to_empty(text).cast("binary").alias("text"),
    )
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    ngram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    top_ngrams = (
        ngram_counts.orderBy(F.desc("count"), "lang", "gram").limit(max_grams).toArrow()
    )
    trees = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
        trees[language] = build_context_tree(
            lang_ngrams["gram"].to_numpy(), lang_ngrams["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def text_code_lengths(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Return the code length in bits of each text (rows) for each language (columns).

    Each distinct n-gram in a window is looked up only once per tree.
    """
    bits = np.zeros((len(texts), len(model.trees)))
    for ngrams, text_slice, offsets in _iter_ngram_windows(texts, model.order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_padding = np.flatnonzero(distinct & 0xFF != _PADDING)
        non_padding = non_padding[np.argsort(distinct[non_padding])]
        for lang_index, tree in enumerate(model.trees.values()):
            ngram_bits = np.zeros(len(distinct))
            ngram_bits[non_padding] = code_lengths(tree, distinct[non_padding])
            bits[text_slice, lang_index] += np.add.reduceat(
                ngram_bits.take(indices), offsets
            )
    return bits


def _predict(
    model: LanguageModel, texts: list[bytes]
) -> list[tuple[str, float, float | None]]:
    languages, predictions = list(model.trees), []
    for text, bits in zip(texts, text_code_lengths(model, texts)):
        if languages and any(map(str.isalpha, text.decode(errors="replace"))):
            best = bits.argmin()
            predictions.append(
                (languages[best], 1 / np.exp2(bits[best] - bits).sum(), bits[best])
            )
        else:
            predictions.append((UNDETERMINED, 0.0, None))
    return predictions


def _prediction_column(documents: DataFrame, model: LanguageModel, text: str) -> Column:
    return map_texts(
        documents.sparkSession, text, partial(_predict, model), _PREDICTION
    )


def with_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and the text's ``code_bits``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the first language by name. All rows are preserved, duplicates get the same
    result, and long texts are not truncated. Empty input returns an empty DataFrame. Existing columns
    with the same names are overwritten.
    """
    prediction = _prediction_column(documents, model, text)
    return documents.withColumns({name: prediction[name] for name in _PREDICTION.names})


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    prediction = _prediction_column(documents, model, text)
    allowed_languages = sorted(
        set(model.trees if languages is None else languages) - {UNDETERMINED}
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
