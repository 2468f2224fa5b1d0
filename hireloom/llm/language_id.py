"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams. A classifier
that only separates Spanish from Portuguese can devote all its weights to their differences, and the classifier count
is quadratic in family size rather than in the total number of languages. Each classifier is trained in its own task.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.arrow import apply_row_udf
from hireloom.functions.sql import with_columns, map_lookup
from hireloom.llm.rows import TEXT, expand_struct
from hireloom.operators.grouping import top_per_group
from hireloom.session import repartition_for_compute, materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "pt", "gl", "ca", "it", "ro"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "bs", "sr", "mk", "bg"),
    "baltic": ("lt", "lv"),
    "celtic": ("ga", "gd", "cy"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "uz", "kk"),
    "semitic": ("ar", "he", "am", "mt"),
    "indo-iranian": ("hi", "mr", "ne", "bn", "ur", "fa"),
    "dravidian": ("ta", "te", "kn", "ml"),
    "austronesian": ("id", "ms", "tl"),
}
FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
# Limits the size of the broadcast model, at 128 KB per classifier.
MAX_CLASSIFIERS = 4_000

_NOT_LETTERS = (string.punctuation + string.digits + string.whitespace).encode()
_LETTERS_ONLY_TABLE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
_BYTES_PER_BATCH = 1 << 20
# Knuth's multiplicative hash.
_HASH_MULTIPLIER = 2654435761
_COST, _TOLERANCE, _MOST_EPOCHS = 10.0, 0.05, 100
# Maps an SVM margin of 1 to a confidence of 0.98.
_CONFIDENCE_SCALE = 4.0


class OneVsOneClassifier(NamedTuple):
    """Pairwise SVMs with one row of ``weights`` per pair of ``labels``. A positive margin favours the first label."""

    labels: list[str]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]


def fit_language_model(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_size: int = 2_000,
) -> LanguageModel:
    """Train on ``labelled_df(text, lang)``, using at most ``sample_size`` full texts per class of each binary SVM.

    Texts are deduplicated and sampled by hash. Rows with a null language or no letters are ignored.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    hashes_df = materialize(
        valid_df.selectExpr("lang", "xxhash64(text) AS hash").distinct()
    )
    language_counts = dict(hashes_df.groupBy("lang").count().take(MAX_CLASSIFIERS + 2))

    family_by_language = {
        language: f"family {family}"
        for family, members in families.items()
        for language in members
    }
    languages_by_family = {}
    for language in sorted(language_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    if (
        sum(
            math.comb(len(classes), 2)
            for classes in (languages_by_family, *languages_by_family.values())
        )
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; group more of them into families"
        )

    class_groups = [
        list(languages_by_family.values()),
        *(
            [[language] for language in members]
            for members in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes, 2)
    ]
    svm_weights = iter(
        _train_pairwise_svms(
            _sample_features(valid_df, hashes_df, language_counts, sample_size),
            class_pairs,
            sample_size,
        )
        if class_pairs
        else ()
    )

    def build_classifier(labels: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            labels,
            np.array([next(svm_weights) for _ in combinations(labels, 2)], np.float32),
        )

    return LanguageModel(
        build_classifier(list(languages_by_family)),
        {
            family: build_classifier(members)
            for family, members in languages_by_family.items()
        },
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` in [0, 1], using only each row's full ``text``. Does not shuffle.

    Predict ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties are broken
    by the largest minimum margin, then alphabetically.
    """
    model_tuples = tuple(model.families), {
        family: tuple(classifier) for family, classifier in model.languages.items()
    }
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_tuples)

    def predict_language(text: str | None) -> tuple[str, float]:
        family_classifier, language_classifiers = broadcast_model.value
        if not language_classifiers or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        vector = features(text)
        family, family_score = _predict_one_vs_one(*family_classifier, *vector)
        language, language_score = _predict_one_vs_one(
            *language_classifiers[family], *vector
        )
        return language, family_score * language_score

    return expand_struct(
        docs,
        apply_row_udf(
            predict_language, "lang_pred STRING, score DOUBLE", TEXT, is_pure=False
        ),
    )


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-gram indices of the lowercased words and their L2-normalised log counts."""
    text_bytes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    ngram_hashes = []
    for start in range(0, len(text_bytes), _BYTES_PER_BATCH):
        chunk = text_bytes[start : start + _BYTES_PER_BATCH + MAX_NGRAM_LENGTH - 1]
        ngrams = chunk.astype(np.uint32)
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_hashes.append(
                (
                    ngrams[:_BYTES_PER_BATCH] * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
                ).astype(np.int16)
            )
            ngrams = ngrams[:-1] << 8 | chunk[size:]
    indices, counts = np.unique(np.concatenate(ngram_hashes), return_counts=True)
    values = np.log1p(counts, dtype=np.float32)
    return indices, values / np.linalg.norm(values)


def train_linear_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], targets: Sequence[int]
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(examples))
    ridge, rng = 0.5 / _COST, np.random.default_rng(0)
    for _ in range(_MOST_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = targets[i] * (weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * targets[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32)


def _predict_one_vs_one(
    labels: list[str], weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the label with the most pairwise votes and a confidence derived from its minimum margin."""
    if len(labels) == 1:
        return labels[0], 1.0
    label_margins = [[] for _ in labels]
    for (first, second), margin in zip(
        combinations(label_margins, 2),
        (weights.take(indices, axis=1) @ values).tolist(),
    ):
        first.append(margin)
        second.append(-margin)
    scores = [
        (sum(margin > 0 for margin in margins), min(margins))
        for margins in label_margins
    ]
    best_score = max(scores)
    return (
        labels[scores.index(best_score)],
        (1 + math.tanh(_CONFIDENCE_SCALE * best_score[1] / 2)) / 2,
    )


def _sample_features(
    valid_df: DataFrame,
    hashes_df: DataFrame,
    language_counts: dict[str, int],
    sample_size: int,
) -> DataFrame:
    """Sample distinct texts per language in hash order and return their features and ``rank``."""
    # Downsample to about twice the sample size first, so a dominant language does not cause partition skew.
    sample_filter = (
        f"pmod(hash, {map_lookup('lang', language_counts)}) < {2 * sample_size + 30}"
    )
    sampled_hashes_df = top_per_group(
        hashes_df.filter(sample_filter), ["lang"], ["hash"], sample_size
    )
    texts_df = (
        with_columns(valid_df, hash="xxhash64(text)")
        .filter(sample_filter)
        .dropDuplicates(["lang", "hash"])
    )
    features_col = apply_row_udf(
        features, "slots ARRAY<SMALLINT>, values ARRAY<FLOAT>", TEXT, is_pure=False
    )
    return materialize(
        expand_struct(
            repartition_for_compute(texts_df.join(sampled_hashes_df, ["lang", "hash"])),
            features_col,
        ).drop("text")
    )


def _train_pairwise_svms(
    sample_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    sample_size: int,
) -> list[np.ndarray]:
    """Train one SVM per class pair, splitting each class's sample quota evenly among its languages."""
    assignments = [
        (classifier_id, sign, language, max(sample_size // len(class_languages), 1))
        for classifier_id, pair in enumerate(class_pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    assignments = sample_df.sparkSession.createDataFrame(
        assignments, "machine BIGINT, sign INT, lang STRING, quota INT"
    )

    def train_classifier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("hash", "ascending"), ("lang", "ascending")])
        examples = [
            (indices.values.to_numpy(), values.values.to_numpy())
            for indices, values in zip(table["slots"], table["values"])
        ]
        weights = train_linear_svm(examples, table["sign"].to_pylist())
        return pa.table({"machine": table["machine"][:1], "weights": [weights]})

    training_groups = (
        sample_df.join(F.broadcast(assignments), "lang")
        .filter("rank <= quota")
        .groupBy("machine")
    )
    weights_table = training_groups.applyInArrow(
        train_classifier, "machine BIGINT, weights ARRAY<FLOAT>"
    ).toArrow()
    return list(weights_table.sort_by("machine")["weights"].to_numpy())
