"""Toxicity scoring with gradient-boosted trees over dense text features.

The features are densities of lexicon words, their proximity to a second-person pronoun, and the rates of uppercase
letters, punctuation and obfuscation. In addition to a short English word list, a lexicon is mined from the labelled
documents, so the model learns abusive terms in any language present in the training data.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    expr,
    floor,
    inline,
    log,
    pmod,
    sqrt,
    when,
)

from adtally.llm.boosting import CalibratedTrees
from adtally.llm.corpus import sample_by_label
from adtally.llm.texts import (
    LETTERS,
    Words,
    to_list_array,
    to_code_points,
    from_utf8,
    map_texts,
    lookup_indices,
    to_utf8,
)
from adtally.llm.workers import broadcast_model

# Common English insults, profanity and hostile words.
ABUSIVE_WORDS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb filth fool freak fuck fucking garbage hate idiot
    idiots imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly useless vermin worthless
""".split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes".split()
# Maps leetspeak characters used inside a word to the letters they replace.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

FOLDS = 5
STEM_LETTERS = 5
NEAR_WORDS = 5
# Thresholds on a mined term's weight: a conservative log ratio of its frequency in toxic versus clean documents.
GRADES = (1.0, 1.75, 2.5)

_STEM_MARKER = "-"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_LOOKALIKE_TABLE = np.frombuffer(
    bytes.maketrans(
        "".join(LOOKALIKES).encode(), "".join(LOOKALIKES.values()).encode()
    ),
    np.uint8,
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and stems. Stems end in a marker, and ``weights`` has one row per lexicon version."""

    terms: pa.StringArray
    weights: np.ndarray

    def weights_of(self, terms: pa.StringArray) -> np.ndarray:
        return np.pad(self.weights, ((0, 0), (0, 1)))[
            :, lookup_indices(terms, self.terms)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_label: int = 4000,
        lexicon_size: int = 20_000,
    ) -> "ToxicityModel":
        """Train on up to ``max_per_label`` full documents per ``label`` (1 for toxic, 0 for clean).

        Training features use out-of-fold lexicons to avoid target leakage, so the trees learn how well a lexicon
        generalizes to unseen text. With no labels every score is 0; with a single class every score is that label.
        """
        sample = sample_by_label(docs, labels, max_per_label).withColumn(
            "fold", pmod(F.hash("doc_id"), FOLDS)
        )
        lexicon = _mine_lexicon(sample, lexicon_size)
        fold_lexicons = broadcast_model(Lexicon(lexicon.terms, lexicon.weights[:FOLDS]))
        by_fold = map_texts(
            lambda texts: to_list_array(features(texts, fold_lexicons.value)),
            "array<array<double>>",
        )
        training_df = sample.select(
            "doc_id", "label", "weight", "fold", by_fold[col("fold")].alias("features")
        )
        table = training_df.toArrow().sort_by("doc_id")
        columns = (table[name].to_numpy() for name in ("label", "weight", "fold"))
        trees = CalibratedTrees.fit(np.array(table["features"].to_pylist()), *columns)
        return cls(Lexicon(lexicon.terms, lexicon.weights[FOLDS:]), trees)

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability that the full text is toxic. Null is scored as empty text, whose rates are all 0."""
        model = broadcast_model(self)

        def score_batch(texts: pa.StringArray) -> pa.Array:
            return pa.array(
                model.value.trees.predict(features(texts, model.value.lexicon)[:, 0])
            )

        return map_texts(score_batch, "double", text)


def _mine_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Mine the terms most associated with toxicity: one version per held-out fold, then one from all folds.

    Term frequency is sublinear: ``n`` occurrences in a document count as ``1 + log(n)``. Abuse tends to be repeated,
    so a few examples are enough to learn a language's terms, while a single long document cannot dominate.
    """
    versions = range(FOLDS + 1)

    def sum_label(label: int, value: str = "1") -> Column:
        sums = (
            f"coalesce(sum({value}) FILTER (WHERE label = {label} AND fold != {fold}), 0)"
            for fold in versions
        )
        return array(*map(expr, sums))

    def compute_weight(version: int) -> Column:
        """Return the log ratio of mean term frequencies minus one standard error.

        Terms found in fewer than two toxic documents get 0, as that is too little evidence.
        """
        toxic = col("toxic")[version] + 0.5
        clean = col("clean")[version] + 0.5
        log_ratio = log(toxic / (toxic_doc_counts[version] + 1)) - log(
            clean / (clean_doc_counts[version] + 1)
        )
        return when(
            col("documents")[version] > 1, log_ratio - sqrt(1 / toxic + 1 / clean)
        ).otherwise(0.0)

    toxic_doc_counts, clean_doc_counts = sample.agg(sum_label(1), sum_label(0)).first()
    # Multiples of 1/1024 sum exactly in floating point, so the lexicon does not depend on the sample's partitioning.
    term_frequency = floor(1024 * (1 + log("uses"))) / 1024
    top_terms = (
        sample.select(
            "label",
            "fold",
            inline(map_texts(_count_terms, "array<struct<term: string, uses: long>>")),
        )
        .withColumn("sightings", term_frequency)
        .groupBy("term")
        .agg(
            sum_label(1, "sightings").alias("toxic"),
            sum_label(0, "sightings").alias("clean"),
            sum_label(1).alias("documents"),
        )
        .select("term", array(*map(compute_weight, versions)).alias("weights"))
        .filter(array_max("weights") > GRADES[0])
        .orderBy(desc(array_max("weights")), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = np.reshape(top_terms["weights"].to_pylist(), (len(top_terms), FOLDS + 1))
    return Lexicon(pa.array(top_terms["term"].to_pylist(), pa.string()), weights.T)


def _count_terms(texts: pa.StringArray) -> pa.ListArray:
    """Count the occurrences of each word and stem per text, after normalizing lookalike characters to letters."""
    words = Words.of(_extract_style_features(texts)[0], LETTERS)
    terms = pa.concat_arrays(
        [words.vocabulary, _stem_words(words.vocabulary)]
    ).dictionary_encode()
    keys, counts = np.unique(
        words.owners << 32 | terms.indices.to_numpy().reshape(2, -1)[:, words.ids],
        return_counts=True,
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [terms.dictionary.take(keys & 0xFFFFFFFF), pa.array(counts)], ["term", "uses"]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _stem_words(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), _STEM_MARKER, ""
    )


def features(texts: pa.StringArray, lexicon: Lexicon) -> np.ndarray:
    """Compute a feature array of shape (texts, lexicon versions, features)."""
    normalized, style = _extract_style_features(texts)
    words = Words.of(normalized, LETTERS)
    counts = np.maximum(words.counts, 1)

    def find_hits(vocabulary_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(vocabulary_mask[words.ids])

    def count_hits(hits: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(hits, words.bounds))

    def build_mask(word_list: list[str]) -> np.ndarray:
        return lookup_indices(words.vocabulary, pa.array(word_list)) >= 0

    def filter_near_pronouns(hits: np.ndarray) -> np.ndarray:
        """Keep the hits within ``NEAR_WORDS`` words of a second-person pronoun in the same text."""
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        start = np.maximum(hits - NEAR_WORDS, words.bounds[text_indices])
        end = np.minimum(hits + NEAR_WORDS + 1, words.bounds[text_indices + 1])
        return hits[np.searchsorted(pronouns, start) < np.searchsorted(pronouns, end)]

    is_abusive = build_mask(ABUSIVE_WORDS)
    pronouns = find_hits(build_mask(SECOND_PERSON))
    base_features = [
        *style,
        np.log(counts),
        count_hits(find_hits(is_abusive)) / counts,
        count_hits(pronouns) / counts,
    ]
    stems = _stem_words(words.vocabulary)
    version_features = []
    for word_weights, stem_weights in zip(
        lexicon.weights_of(words.vocabulary), lexicon.weights_of(stems), strict=True
    ):
        densities = [
            count_hits(find_hits(w > grade)) / counts
            for w in (word_weights, stem_weights)
            for grade in GRADES
        ]
        hits = find_hits(is_abusive | (word_weights > GRADES[-1]))
        proximity = count_hits(filter_near_pronouns(hits)) / np.maximum(
            count_hits(hits), 1
        )
        version_features.append(
            np.stack(
                [*base_features, *densities, count_hits(hits) / counts, proximity],
                axis=1,
            )
        )
    return np.stack(version_features, axis=1)


def _extract_style_features(
    texts: pa.StringArray,
) -> tuple[pa.StringArray, list[np.ndarray]]:
    """Return the texts with lookalikes normalized, and their uppercase, punctuation and obfuscation rates."""
    data, offsets = to_utf8(pc.binary_join_element_wise("  ", texts, "  ", ""))
    candidates = np.flatnonzero(
        (data > ord(" ")) & ((data < ord("a")) | (data > ord("z")))
    )
    values = data[candidates]

    def find_chars(characters: str) -> np.ndarray:
        return candidates[np.isin(values, list(characters.encode()), kind="table")]

    def filter_inside_words(positions: np.ndarray) -> np.ndarray:
        return positions[
            _IS_LETTER[data[positions - 1]] & _IS_LETTER[data[positions + 1]]
        ]

    def compute_rate(*position_arrays: np.ndarray) -> np.ndarray:
        return sum(
            np.diff(np.searchsorted(positions, offsets))
            for positions in position_arrays
        ) / np.diff(offsets)

    non_ascii = to_code_points(values[values > 0x7F])
    unicode_upper = candidates[values >= 0xC0][
        np.isin(non_ascii, [c for c in np.unique(non_ascii) if chr(c).isupper()])
    ]
    lookalikes = filter_inside_words(find_chars("".join(LOOKALIKES)))
    separators = filter_inside_words(find_chars(".-_"))
    spelt_out = separators[data[separators] == data[separators + 2]]
    tripled = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    rates = [
        compute_rate(find_chars(string.ascii_uppercase), unicode_upper),
        compute_rate(find_chars("!?")),
        compute_rate(find_chars(string.punctuation)),
        compute_rate(lookalikes, filter_inside_words(find_chars("*#")), spelt_out),
        compute_rate(tripled[_IS_LETTER[data[tripled]]]),
    ]
    normalized = data.copy()
    normalized[lookalikes] = _LOOKALIKE_TABLE[data[lookalikes]]
    return from_utf8(normalized, offsets), rates
