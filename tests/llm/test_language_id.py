import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np

from hireloom.llm.language_id import (
    FEATURE_BITS,
    LanguageModel,
    OneVsOneClassifier,
    features,
    fit_language_model,
    train_linear_svm,
    with_language,
)
from hireloom.llm.queries import TABLES, document_languages, read
from tests.llm.support import to_multiset, with_conflicting_columns

# Synthetic languages: those in the same family share all but one syllable.
SYLLABLES = {
    "es": "la de ra mo ción",
    "pt": "la de ra mo ção",
    "it": "la de ra mo zione",
    "ru": "на по ст ов ы",
    "uk": "на по ст ов ї",
    "xx": "kw zh qo vy",
}


def generate_text(lang, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text STRING, lang STRING").coalesce(2)


def test_query_accuracy_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .join(read(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    outcomes = Counter(row.lang_pred == row.lang for row in rows if row.held_out)
    assert outcomes[True] >= 0.98 * outcomes.total()


def test_distinguishes_similar_languages_within_family(spark):
    train_rows = [
        (generate_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(400 if lang == "es" else 20)
    ]
    model = fit_language_model(
        with_conflicting_columns(
            make_labelled_df(
                spark, [*train_rows, *train_rows, (None, "fr"), ("1", "de")]
            )
        ),
        sample_size=30,
    )
    assert model.families.labels == ["family romance", "family slavic", "xx"]
    assert [
        len(classifier.weights)
        for classifier in (model.families, *model.languages.values())
    ] == [3, 3, 1, 0]

    test_rows = [
        (generate_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(1000, 1020)
    ]
    test_rows += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 \U0001f600", "und"),
        (generate_text("uk", 0, 120_000), "uk"),
    ]
    predictions_df = with_language(
        with_conflicting_columns(make_labelled_df(spark, 2 * test_rows)), model
    )
    assert to_multiset(predictions_df, "lang", "lang_pred") == Counter(
        (lang, lang) for _, lang in 2 * test_rows
    )


def test_svm_minimum_training_margin_is_near_one():
    examples = [
        features(generate_text(lang, seed))
        for lang in ("es", "pt")
        for seed in range(50)
    ]
    labels = [1] * 50 + [-1] * 50
    weights = train_linear_svm(examples, labels)
    assert (
        0.8
        < min(
            label * weights[indices] @ values
            for label, (indices, values) in zip(labels, examples)
        )
        < 1.05
    )


def test_handles_single_language_missing_labels_and_empty_input(spark):
    for lang, expected in [("en", ("en", 1.0)), (None, ("und", 0.0))]:
        docs_df = make_labelled_df(spark, [("word", lang)])
        assert to_multiset(
            with_language(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
        ) == Counter([expected])
    assert (
        with_language(
            make_labelled_df(spark, []), fit_language_model(make_labelled_df(spark, []))
        ).collect()
        == []
    )


def test_predictions_match_reference_one_vs_one_voting(spark):
    rng = np.random.default_rng(5)

    def make_classifier(*labels):
        return OneVsOneClassifier(
            list(labels),
            rng.normal(size=(len([*combinations(labels, 2)]), 1 << FEATURE_BITS)),
        )

    def predict(classifier, text):
        indices, values = features(text)
        margins = dict(
            zip(
                combinations(classifier.labels, 2),
                classifier.weights[:, indices] @ values,
            )
        )
        margins |= {
            (second, first): -margin for (first, second), margin in margins.items()
        }
        label_margins = {
            label: [margin for (first, _), margin in margins.items() if first == label]
            for label in classifier.labels
        }
        return max(
            classifier.labels,
            key=lambda label: (
                sum(np.greater(label_margins[label], 0)),
                min(label_margins[label], default=0),
            ),
        )

    # Exercise tie-breaking: random weights often produce voting cycles, and zero weights always tie.
    tied_classifier = OneVsOneClassifier(["f", "g"], np.zeros((1, 1 << FEATURE_BITS)))
    model = LanguageModel(
        make_classifier("x", "y", "z"),
        {
            "x": make_classifier("a", "b", "c", "d"),
            "y": make_classifier("e"),
            "z": tied_classifier,
        },
    )
    texts = [generate_text(lang, seed, 1) for lang in SYLLABLES for seed in range(30)]
    expected = Counter(
        (text, predict(model.languages[predict(model.families, text)], text))
        for text in texts
    )
    assert (
        to_multiset(
            with_language(
                make_labelled_df(spark, [(text, None) for text in texts]), model
            ),
            "text",
            "lang_pred",
        )
        == expected
    )
    assert {"e", "f"} < {lang for _, lang in expected}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def run_query(dataset_name: str, held_out_label: str | None) -> Counter:
        labels = {
            n: ("es", "ru")[n % 2] if zlib.crc32(b"%d" % n) % 5 else held_out_label
            for n in range(40)
        }
        rows = [
            (n, generate_text(("es", "ru")[n % 2], n), label, None, None)
            for n, label in labels.items()
        ]
        docs_df = spark.createDataFrame(rows, TABLES["documents"]).coalesce(1)
        docs_df.write.parquet(f"{tmp_path / dataset_name}/documents.parquet")
        return to_multiset(document_languages(spark, str(tmp_path / dataset_name)))

    assert run_query("unlabelled", None) == run_query("mislabelled", "xx")
