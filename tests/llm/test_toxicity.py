import random

import numpy as np
import pytest

from gateline.llm.toxicity import ToxicityModel, fit_toxicity
from gateline.sources.literals import literal_table
from tests.llm.corpus import collect_column, make_documents, random_text

_EXAMPLES_SCHEMA = "text string, toxic int"
# Made-up insults.
_INSULTS = ["nitwhack", "dunderplug", "gormfish"]


def examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    inserted_words = [rng.choice(_INSULTS) if i % 6 == 0 else "" for i in range(count)]
    return [
        (
            f"{random_text(rng, rng.randint(5, 200))} {word} {random_text(rng, 5)}",
            int(bool(word)),
        )
        for word in inserted_words
    ]


@pytest.fixture(scope="module")
def training(spark):
    """Return training data with a few wrong, null and invalid labels and one heavily duplicated row."""
    rows = [
        (text, label or int(i % 25 == 1))
        for i, (text, label) in enumerate(examples(1, 600))
    ]
    rows += [rows[1]] * 300 + [(None, 0), ("", 1), ("unknown", None), ("odd", 7)]
    return literal_table(spark, rows, _EXAMPLES_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(training)


def test_accuracy_on_held_out_texts(spark, model):
    texts, labels = zip(*examples(2, 300), strict=True)
    scores = np.array(
        collect_column(model.score(make_documents(spark, texts)), "score")
    )
    assert ((scores >= 0.3) == labels).mean() >= 0.99


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = random_text(random.Random(3), 200_000)
    toxic_ending = long_text + "\nGORMFISH" * 4000
    texts = [None, "", "é", long_text, toxic_ending, "nitwhack", "nitwhack"]
    docs = make_documents(spark, texts).selectExpr("*", "'x' AS score")
    scores = collect_column(model.score(docs), "score")
    assert scores[0] == scores[1] and scores[5] == scores[6]
    assert 0 < max(scores[:4]) < 0.3 <= min(scores[4:]) <= 1


def test_fit_on_small_sample_is_independent_of_partitioning(training):
    first, second = (
        fit_toxicity(training.repartition(n), sample_features=1500) for n in (2, 5)
    )
    assert first.weights.any() and np.array_equal(first.weights, second.weights)


def test_model_save_and_load_round_trip(spark, model, output):
    model.save(spark, output)
    loaded = ToxicityModel.load(spark, output)
    assert (loaded.orders, loaded.bias) == (model.orders, model.bias)
    assert np.array_equal(loaded.weights, model.weights)


@pytest.mark.parametrize("rows", [[], [("fine", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    model = fit_toxicity(literal_table(spark, rows, _EXAMPLES_SCHEMA))
    assert (
        collect_column(model.score(make_documents(spark, ["any text"])), "score")[0]
        < 0.3
    )
    assert model.score(make_documents(spark, [])).collect() == []
