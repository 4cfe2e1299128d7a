"""Language identification by word frequencies, backing off to character n-grams (Jauhiainen et al., 2016)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
)

from adtally.llm.corpus import sample_by_label
from adtally.llm.texts import (
    LETTERS,
    Words,
    to_code_points,
    map_texts,
    lookup_indices,
    concat_ranges,
    to_utf8,
    extract_words,
)
from adtally.llm.workers import broadcast_model
from adtally.operators.skew import with_group_totals

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
# Low enough to keep a document that is split evenly between two languages.
MIN_SCORE = 0.4

_WORDS = 0
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Frequencies:
    """Sparse log frequencies relative to the floor for unseen keys. Key ``i`` spans ``starts[i]:starts[i + 1]``."""

    keys: pa.Array
    starts: np.ndarray
    languages: np.ndarray
    logs: np.ndarray

    def means(
        self, keys: pa.Array, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean log frequency of each word's keys per (language, word), ignoring out-of-vocabulary keys."""
        key_indices = lookup_indices(keys, self.keys)
        word_indices = word_indices[key_indices >= 0]
        key_indices = key_indices[key_indices >= 0]
        entry_counts = self.starts[key_indices + 1] - self.starts[key_indices]
        entries = concat_ranges(self.starts[key_indices], entry_counts)
        flat_indices = self.languages[entries] * shape[1] + np.repeat(
            word_indices, entry_counts
        )
        sums = np.bincount(flat_indices, self.logs[entries], math.prod(shape)).reshape(
            shape
        )
        return sums / np.maximum(np.bincount(word_indices, minlength=shape[1]), 1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: dict[int, Frequencies]

    @classmethod
    def fit(
        cls, docs: DataFrame, docs_per_language: int = 1000, min_frequency: float = 1e-5
    ) -> "LanguageModel":
        """Count words and n-grams in up to ``docs_per_language`` full documents (doc_id, text, lang) per language.

        Words and n-grams are kept if their relative frequency is at least ``min_frequency``. Frequencies are computed
        per language, separately for words and each n-gram size, so the model has at most ``5 / min_frequency``
        entries per language. Rows with a null id or language are ignored.
        """
        sample = sample_by_label(
            docs, docs.select("doc_id", col("lang").alias("label")), docs_per_language
        )
        grouped_words = sample.select(
            "label", explode(extract_words("text", LETTERS)).alias("word")
        ).groupBy("label", "word")
        padded = concat(lit(" "), "word", lit(" "))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?=(.{{{size}}}))"), 1)
            for size in range(1, MAX_NGRAM_SIZE + 1)
        )
        counts = (
            grouped_words.count()
            .select(
                "label",
                "count",
                posexplode(array(array("word"), *ngrams)).alias("size", "keys"),
            )
            .select("label", "count", "size", explode("keys").alias("key"))
            .filter(col("key") != " ")
            .groupBy("label", "size", "key")
            .agg(F.sum("count").alias("count"))
        )
        frequencies = with_group_totals(
            counts, ["label", "size"], total=F.sum("count")
        ).select("label", "size", "key", (col("count") / col("total")).alias("share"))
        features = frequencies.filter(col("share") >= min_frequency).toArrow()
        languages = sorted(pc.unique(features["label"]).to_pylist())

        def build_frequencies(size: int) -> Frequencies:
            rows = features.filter(pc.equal(features["size"], size)).sort_by("key")
            keys, language_counts = pc.value_counts(
                rows["key"].cast(pa.string())
            ).flatten()
            # Smoothing: a key unseen in a language gets an implicit frequency of min_frequency / 10.
            return Frequencies(
                keys if size == _WORDS else _hash_ngrams(keys, size)[0],
                np.cumulative_sum(language_counts.to_numpy(), include_initial=True),
                lookup_indices(
                    rows["label"].combine_chunks(), pa.array(languages, pa.string())
                ),
                np.log(10 * rows["share"].to_numpy() / min_frequency),
            )

        return cls(
            languages,
            build_frequencies(_WORDS),
            {size: build_frequencies(size) for size in range(MAX_NGRAM_SIZE, 0, -1)},
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct with the predicted ``lang`` of the full text and a ``score`` from 0 to 1.

        Ties go to the language that sorts first. The score is the language's softmax probability times the fraction
        of words covered by the model, so an unknown script scores 0. Null texts and texts without letters return
        "und" with score 0, as do all texts if the model has no languages.
        """
        model = broadcast_model(self)
        return map_texts(
            lambda texts: model.value._identify(texts),
            "struct<lang: string, score: double>",
            text,
        )

    def _identify(self, texts: pa.StringArray) -> pa.StructArray:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = Words.of(texts, LETTERS)
            log_freqs, is_known = self._word_scores(words.vocabulary)
            word_counts = np.maximum(words.counts, 1)
            # Words in a text are highly correlated, so logits grow only with the square root of the word count.
            logits = np.stack(
                [words.totals(lang_log_freqs) for lang_log_freqs in log_freqs]
            ) / np.sqrt(word_counts)
            confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = np.where(has_letters, logits.argmax(axis=0), predictions)
            scores = has_letters * confidence * words.totals(is_known) / word_counts
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(predictions), pa.array(scores)], ["lang", "score"]
        )

    def _word_scores(self, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return log frequencies per (language, word) and a mask of the words covered by the model.

        An out-of-vocabulary word backs off to the mean over its known n-grams, using the largest size with a match.
        """
        log_freqs = self.words.means(
            vocabulary,
            np.arange(len(vocabulary)),
            (len(self.languages), len(vocabulary)),
        )
        for size, ngram_freqs in self.grams.items():
            unscored = np.flatnonzero(~log_freqs.any(axis=0))
            padded = pc.binary_join_element_wise(
                " ", vocabulary.take(unscored), " ", ""
            )
            log_freqs[:, unscored] = ngram_freqs.means(
                *_hash_ngrams(padded, size), (len(self.languages), len(unscored))
            )
        return log_freqs, log_freqs.any(axis=0)


def _hash_ngrams(words: pa.StringArray, size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the hash and word index of each character n-gram of length ``size`` within a word."""
    code_points = to_code_points(to_utf8(words)[0])
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    num_windows = max(len(code_points) - size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(size):
        hashes = (
            hashes * _NGRAM_HASH_MULTIPLIER + code_points[offset : offset + num_windows]
        )
    within_word = word_indices[:num_windows] == word_indices[size - 1 :]
    return pa.array(hashes[within_word]), word_indices[:num_windows][within_word]


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows identified as one of the model's languages with at least ``min_score``, preserving all columns."""
    language = model.identify()
    return docs.filter(
        (language["lang"] != UNDETERMINED) & (language["score"] >= min_score)
    )
