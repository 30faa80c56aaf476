"""Tests for the attention model's gradients and its accuracy on unseen documents."""

import numpy as np
import pyarrow as pa
import pytest

from flowguard.llm.attention import fit_attention
from flowguard.llm.passages import PASSAGE_WORDS, encode_passages
from flowguard.llm.quality import QualityClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    random_prose,
    random_words,
    make_rng,
)
from tests.rows import collect_rows

# Synthetic spam tokens.
SPAM = "BUY NOW!!! $$$ cheap cheap | click | here | 100% FREE ### win win win".split()


def make_labelled_texts(seed, count):
    """Return alternating clean and spam texts, and each spam passage's index (None if clean)."""
    rng, texts, spam_indices = make_rng(seed), [], []
    for n in range(count):
        passages = [random_prose(rng, PASSAGE_WORDS) for _ in range(rng.randint(2, 25))]
        spam_indices.append(rng.randrange(len(passages)) if n % 2 else None)
        if n % 2:
            spam = rng.choices(SPAM, k=20) + random_words(rng, PASSAGE_WORDS - 20)
            passages[spam_indices[-1]] = " ".join(spam)
        texts.append(" ".join(passages))
    return texts, spam_indices


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    texts, spam_indices = make_labelled_texts(0, 300)
    labels = [(n, int(spam_index is None)) for n, spam_index in enumerate(spam_indices)]
    labels += [(0, 1), (1, None), (None, 0), (10**6, 1), (300, 1)]
    docs = documents(
        spark, [*texts, None, texts[0]], [*range(301), 0], label=["clash"] * 302
    )
    return QualityClassifier.fit(docs, make_labels_df(spark, labels))


def test_gradients_match_finite_differences():
    bags = encode_passages(pa.array(make_labelled_texts(0, 6)[0]))
    labels = np.array([1.0, 0] * 3)
    model = fit_attention(bags, labels, steps=5, seed=0)

    def compute_loss():
        return -np.mean(np.log(np.abs(1 - labels - model.read(bags).scores)))

    for weight, gradient in zip(model.weights, model.gradients(bags, labels)):
        delta = 1e-6 * np.random.default_rng(0).normal(size=weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert loss_plus - compute_loss() == pytest.approx(
            2 * np.sum(gradient * delta), rel=1e-4
        )
        weight += delta


def test_passage_encoding_covers_all_words_and_is_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "again again",
        random_prose(make_rng(), 33),
        random_prose(make_rng(), 33),
    ]
    bags = encode_passages(pa.array(texts))
    assert bags.sizes.tolist() == [1] * 7 + [625, 1, 2, 2]
    unbatched = [
        encode_passages(pa.array([text], pa.string())).passages for text in texts
    ]
    assert np.array_equal(bags.passages, np.vstack(unbatched))


def test_attention_locates_spam_passage_in_unseen_documents(spark, classifier):
    texts, spam_indices = make_labelled_texts(1, 200)
    results = evaluate_on_texts(spark, texts, classifier.assess("text"))
    assert (
        np.mean(
            [(r["score"] >= 0.7) == (i is None) for r, i in zip(results, spam_indices)]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [
                r["key_passage"] == i
                for r, i in zip(results, spam_indices)
                if i is not None
            ]
        )
        >= 0.95
    )


def test_detects_spam_at_end_of_long_text(spark, classifier):
    clean_text = random_prose(make_rng(), 3200)
    spam_text = f"{clean_text} {' '.join(SPAM * 10)}"
    clean_score, spam_score = evaluate_on_texts(
        spark, [clean_text, spam_text], classifier.assess("text")["score"]
    )
    assert clean_score >= 0.7 > spam_score


def test_edge_case_scores_are_valid_and_unchanged_after_save_and_load(
    spark, classifier, tmp_path
):
    classifier.save(spark, f"{tmp_path}/quality.json")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/quality.json")
    scores = evaluate_on_texts(
        spark, EDGE_CASE_TEXTS, classifier.assess("text")["score"]
    )
    assert all(0 <= score <= 1 for score in scores) and scores[:3] == [0, 0, 0]
    assert (
        evaluate_on_texts(spark, EDGE_CASE_TEXTS[::-1], loaded.assess("text")["score"])
        == scores[::-1]
    )


def test_filter_returns_high_quality_rows_unchanged(spark, classifier):
    clean_text, spam_text = make_labelled_texts(2, 2)[0]
    docs = documents(
        spark,
        [clean_text, clean_text, spam_text],
        [None, None, 1],
        score=[1, 1, 2],
        row=[3, 3, 4],
    )
    expected_row = {"doc_id": None, "text": clean_text, "score": 1, "row": 3}
    assert collect_rows(classifier.keep_good(docs)) == [expected_row, expected_row]


@pytest.mark.parametrize("bounds", [{"max_documents": 0}, {"max_bytes": 3}])
def test_empty_training_set_yields_neutral_score(spark, bounds):
    docs = documents(spark, ["some text"])
    labels_df = make_labels_df(spark, [(0, 1)])
    untrained = QualityClassifier.fit(docs, labels_df, **bounds)
    assert evaluate_on_texts(
        spark, ["some text"], untrained.assess("text")["score"]
    ) == [0.5]
