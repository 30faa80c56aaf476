"""Tests for one-permutation hashing fingerprints against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    documents,
    replace_random_words,
    jaccard,
    random_prose,
    make_rng,
    shingles_of,
)


def compute_similarities(spark, fingerprinter, texts, other_texts):
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("text"), fingerprinter.fingerprint("other")
    )
    result_df = documents(spark, texts, other=other_texts).select(
        "doc_id", similarity.alias("likeness")
    )
    return result_df.toArrow().sort_by("doc_id")["likeness"].to_numpy()


@pytest.mark.parametrize(
    "prints", [Fingerprinter(), Fingerprinter(bins=1024, bits=1)], ids=str
)
def test_similarity_is_unbiased_at_low_and_high_bin_occupancy(spark, prints):
    rng = make_rng()
    lengths = [20] * 80 + [100] * 80 + [3000] * 80
    texts = [random_prose(rng, length) for length in lengths]
    variants = [
        replace_random_words(rng, text, length // 20)
        for text, length in zip(texts, lengths)
    ]
    exact = [jaccard(shingles_of(a), shingles_of(b)) for a, b in zip(texts, variants)]
    errors = (compute_similarities(spark, prints, texts, variants) - exact).reshape(
        3, -1
    )
    assert np.abs(errors.mean(axis=1)).max() < 0.015
    assert errors.std(axis=1).max() < 0.05


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    texts = [f"word{n}" for n in range(300)] + [None]
    similarities = compute_similarities(
        spark, Fingerprinter(), texts, texts[1:] + texts[:1]
    )
    assert similarities.min() == 0 and similarities.max() < 0.1


def test_fingerprint_depends_only_on_shingle_set(spark):
    texts = [*EDGE_CASE_TEXTS, "TWO words", "again " * 5, *reversed(EDGE_CASE_TEXTS)]
    fingerprints = evaluate_on_texts(
        spark, texts, to_hex(Fingerprinter().fingerprint("text"))
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    pairs = set(zip(fingerprints, map(frozenset, map(shingles_of, texts))))
    assert (
        len(pairs) == len(set(fingerprints)) == len({shingles for _, shingles in pairs})
    )
    assert compute_similarities(spark, Fingerprinter(), texts, texts).tolist() == [
        1
    ] * len(texts)


def test_handles_empty_input_and_null_fingerprint(spark):
    fingerprinter = Fingerprinter()
    assert evaluate_on_texts(spark, [], fingerprinter.fingerprint("text")) == []
    null_col = F.lit(None).cast("array<long>")
    assert evaluate_on_texts(
        spark,
        ["text"],
        fingerprinter.likeness(fingerprinter.fingerprint("text"), null_col),
    ) == [None]
