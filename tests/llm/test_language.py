"""Test language identification on held-out documents and check gradients against finite differences."""

import numpy as np
import pytest

from tallyward.llm.byte_network import (
    PADDING_BYTE,
    WINDOW_BYTES,
    ByteNetwork,
    train_network,
)
from tallyward.llm.jobs import predicted_languages
from tallyward.llm.language import fit_language_model, identify_language
from tallyward.llm.tables import read_corpus
from tallyward.schemas import TEXT
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted_tuples

OTHER_SYLLABLES = ("ры", "бо", "ws", "gh", "yx")


def test_gradients_match_finite_differences():
    data = np.frombuffer(generate_text(0, 12).encode(), np.uint8)[:40]
    bounds = np.array([0, 20, 40])
    network = train_network(data, bounds, np.array([0, 1]), steps=1, seed=0)
    network = ByteNetwork(*(weights.astype(np.float64) for weights in network))
    windows = np.pad(
        data.reshape(2, 20),
        [(0, 0), (0, WINDOW_BYTES - 20)],
        constant_values=PADDING_BYTE,
    )

    def compute_loss():
        return -np.log(network.classify(data, bounds).diagonal()).mean()

    for weights, gradients in zip(
        network, network.gradients(windows, np.array([0, 1]))
    ):
        max_grad_index = np.abs(gradients).argmax()
        baseline_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradients.flat[max_grad_index], rel=1e-3
        )


def test_predicts_language_of_held_out_documents(spark, larger_dir):
    predictions_df = predicted_languages(spark, larger_dir).join(
        read_corpus(spark, larger_dir, "documents"), "doc_id"
    )
    held_out = collect_sorted_tuples(
        predictions_df.filter("held_out"), "lang", "lang_pred", "score"
    )
    assert (
        sum(lang == predicted for lang, predicted, _ in held_out)
        >= 0.97 * len(held_out)
        > 100
    )
    assert all(0 <= score <= 1 for *_, score in held_out)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    training_rows = [(n, generate_text(n, 50), "aa") for n in range(9)]
    training_rows += [
        (n, generate_text(n, 50, OTHER_SYLLABLES), "bb") for n in range(9)
    ]
    training_rows += [
        (None, generate_text(0, 50), None),
        (1, None, "cc"),
        (2, "123", "dd"),
    ]
    model = fit_language_model(
        documents(spark, training_rows, lang=TEXT), per_language=5, steps=60
    )
    assert model.languages == ["aa", "bb"]

    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{generate_text(1, 2_000)} {generate_text(2, 50_000, OTHER_SYLLABLES)}"),
        (2, "12 + 3 😀"),
        (3, "kalo"),
    ]
    actual = collect_sorted_tuples(
        identify_language(documents(spark, rows), model), "doc_id", "lang_pred", "score"
    )
    assert len(actual) == len(rows)
    assert [doc_id for doc_id, *prediction in actual if prediction == ["und", 0]] == [
        None,
        -3,
        -2,
        -1,
        2,
    ]
    assert [lang for doc_id, lang, _ in actual if doc_id in (1, 3)] == ["bb", "aa"]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [], lang=TEXT)
    model = fit_language_model(empty_df)
    assert collect_sorted_tuples(
        identify_language(documents(spark, [(1, "word")]), model), "lang_pred", "score"
    ) == [("und", 0)]
    assert identify_language(empty_df, model).collect() == []
