"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.corpus import in_fold, read_documents

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NOISE_BYTES = (string.digits + string.punctuation).encode()
_NOISE_TO_SPACES = bytes.maketrans(_NOISE_BYTES, b" " * len(_NOISE_BYTES))
_EXCERPT_CHARACTERS = 1024
# Compress texts in blocks so that long texts depend on the dictionary as much as short ones.
_BLOCK_BYTES = 4096


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, replace ASCII digits and punctuation with spaces, and pad each word with single spaces."""
    return b" %s " % b" ".join(
        text.lower().encode().translate(_NOISE_TO_SPACES).split()
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_BLOCK_BYTES,
        dict_size=1 << 17,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    normalized = _normalize_text(text)
    blocks = [
        normalized[start : start + _BLOCK_BYTES]
        for start in range(0, len(normalized), _BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]


def _predict_languages(
    texts: pa.Array, dictionaries: dict[str, bytes], min_margin: float
) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    margins = np.zeros(len(texts))
    rejected = ~has_letter
    if dictionaries and has_letter.any():
        # With only one language, use an empty dictionary as the baseline.
        compressors = [
            _build_compressor(content)
            for content in [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
        ]
        sizes = np.array(
            [
                _compressed_sizes(text, compressors)
                for text in texts.filter(has_letter).to_pylist()
            ]
        )
        best_indices = sizes[:, : len(dictionaries)].argmin(axis=1)
        best_sizes = sizes[np.arange(len(sizes)), best_indices]
        second_best_sizes = np.sort(sizes, axis=1)[:, 1]
        langs[has_letter] = np.array(list(dictionaries), object)[best_indices]
        scores[has_letter] = 1 / np.exp2(
            np.minimum(best_sizes[:, None] - sizes, 0)
        ).sum(axis=1)
        margins[has_letter] = (second_best_sizes - best_sizes) / second_best_sizes
        rejected |= margins < min_margin
    columns = [
        pa.array(langs, pa.string()),
        pa.array(scores),
        pa.array(margins),
        pa.array(rejected),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "margin", "rejected"])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one raw-content Zstandard dictionary per language, most frequent language first."""

    dictionaries: Broadcast

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_texts: int = 256,
        dictionary_bytes: int = 1 << 17,
        max_languages: int = 500,
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Each dictionary concatenates excerpts of about ``sample_texts`` distinct texts, sampled by hash from
        all rows of the language, up to ``dictionary_bytes``. The total sample is capped at ``sample_texts``
        times the number of languages. Raises ``ValueError`` if there are more than ``max_languages`` languages.
        """
        valid_rows = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        valid_rows = valid_rows.select("lang", F.xxhash64("text").alias("draw"), "text")
        counts = valid_rows.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
        counts_by_lang = dict(
            counts.orderBy(F.desc("texts"), "lang").take(max_languages + 1)
        )
        if len(counts_by_lang) > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages.")
        dictionaries = dict.fromkeys(counts_by_lang, b"")
        if counts_by_lang:
            text_count = F.map_from_arrays(
                F.lit(list(counts_by_lang)), F.lit(list(counts_by_lang.values()))
            )[F.col("lang")]
            sampled = valid_rows.withColumn("lot", F.pmod("draw", text_count)).filter(
                F.col("lot") < sample_texts
            )
            excerpts = sampled.withColumn(
                "text", F.substring("text", 1, _EXCERPT_CHARACTERS)
            ).distinct()
            for row in excerpts.orderBy("lot", "draw", "lang").take(
                sample_texts * len(counts_by_lang)
            ):
                dictionaries[row.lang] = (
                    dictionaries[row.lang] + _normalize_text(row.text)
                )[:dictionary_bytes]
        return cls(labelled.sparkSession.sparkContext.broadcast(dictionaries))

    def identify(self, text: Column, min_margin: float = 0.02) -> Column:
        """Predict the language of the full text as a struct of ``lang``, ``score``, ``margin`` and ``rejected``.

        ``margin`` is the relative reduction in compressed size of the best language over the second best;
        predictions below ``min_margin`` are rejected. Ties go to the more frequent language. ``score`` is the
        best language's normalized likelihood, from 0 to 1, assuming each extra byte halves the likelihood.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. If the model has
        no dictionaries, other texts are also ``und``, but there is no basis for rejecting them.
        """
        dictionaries = self.dictionaries
        result_type = "lang string, score double, margin double, rejected boolean"
        return map_texts(
            lambda texts: _predict_languages(texts, dictionaries.value, min_margin),
            result_type,
            text,
        )


def drop_unidentified(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Drop the rows whose language prediction is rejected, leaving all columns unchanged."""
    return documents.filter(~identifier.identify(F.col("text"))["rejected"])


def language_guesses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% of the corpus and marking the rest ``held_out``."""
    documents = read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)
    prediction = LanguageIdentifier.fit(documents.filter(~is_held_out)).identify(
        F.col("text")
    )
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )
