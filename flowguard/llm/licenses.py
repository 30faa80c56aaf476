"""Detect license notices with a trained paragraph classifier in a single column expression.

Logistic regression over unigrams and bigrams labels each paragraph with a license family, `unknown`
(an unrecognized license) or `none`. A predicted family is accepted only if its calibrated
probability meets the threshold and the paragraph is similar to one of the family's templates;
otherwise it falls back to `unknown`. The model is embedded in the query plan, so scanning needs no
Python UDF and no shuffle.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.literals import array_literal, lookup_by_index, index_of
from flowguard.llm import license_examples
from flowguard.llm.license_examples import NO_LICENSE, UNKNOWN_LICENSE
from flowguard.llm.softmax import (
    SparseBinaryMatrix,
    fit_softmax,
    fit_temperature,
    softmax,
)

# Too common to be useful as unigrams. They still count in bigrams with a non-stop word.
STOP_WORDS = frozenset(
    """a an and any are as at be by c can for if in into is it its no not of on or that the this to
    was we with you""".split()
)

# Every Nth labelled paragraph is held out for calibration.
CALIBRATION_PERIOD = 5
# Fraction of held-out unknown licenses allowed to exceed the probability threshold.
UNKNOWN_SLIP = 0.05
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

# A newline ends a paragraph unless it is a mid-sentence line wrap in prose or a code comment.
PARAGRAPH_BREAK = r"""(?x) \n (?:
    (?<! [^\n]{39} [\p{L}\p{N},;"-] \r? \n )    # after a short or finished line,
  | (?! [\ \t*\#/;>-]*+ [\p{L}\p{N}("] )        # before one without words,
  | (?= [\ \t*\#/;>-]*+ [\w-]++ : \s )          # or before a field, as in "License: ..."
)"""


@dataclass(frozen=True)
class LicenseScanner:
    """License classifier with a row of calibrated `weights` per term and `templates` per label.

    A term's rarity is the inverse of the number of labels whose examples contain it. Weighting
    similarity by rarity prevents terms shared across licenses from confirming a specific family.
    """

    labels: list[str]
    terms: list[str]
    weights: np.ndarray
    biases: np.ndarray
    min_probability: float
    templates: list[list[list[int]]]
    rarities: list[float]

    @classmethod
    def default(cls, spark: SparkSession) -> "LicenseScanner":
        """Train a scanner on the built-in examples, which cover fourteen license families."""
        examples_df = _create_labelled_df(
            spark, license_examples.generate_labelled_paragraphs()
        )
        return cls.fit(
            examples_df, _create_labelled_df(spark, license_examples.templates())
        )

    @classmethod
    def fit(
        cls, examples_df: DataFrame, templates_df: DataFrame, max_paragraphs: int = 5000
    ) -> "LicenseScanner":
        """Train on two DataFrames with `label` and `text` columns, ignoring rows with nulls.

        `examples_df` holds paragraphs labelled with a family, `unknown` or `none`, of which at most
        `max_paragraphs` are sampled. `templates_df` holds the texts used to confirm predicted
        families and must not exceed `max_paragraphs` rows.
        """
        rows = _sample_terms(examples_df, max_paragraphs)
        template_rows = _sample_terms(templates_df, max_paragraphs + 1)
        if len(template_rows) > max_paragraphs:
            raise ValueError(f"more than {max_paragraphs} templates")
        labels = sorted({NO_LICENSE, UNKNOWN_LICENSE, *(label for label, _ in rows)})
        term_label_pairs = {
            (term, label) for label, ngrams in rows + template_rows for term in ngrams
        }
        label_counts = Counter(term for term, _ in term_label_pairs)
        terms = sorted(label_counts)
        term_to_id = {term: term_id for term_id, term in enumerate(terms)}

        def vectorize(
            samples: list[tuple[str, list[str]]],
        ) -> tuple[SparseBinaryMatrix, np.ndarray]:
            features = SparseBinaryMatrix(
                [[term_to_id[term] for term in ngrams] for _, ngrams in samples],
                len(terms),
            )
            return features, np.array(
                [labels.index(label) for label, _ in samples], np.int64
            )

        # Most corpus paragraphs have no known terms. Empty examples train the biases toward `none`.
        empty_rows = [(NO_LICENSE, [])] * (len(rows) // CALIBRATION_PERIOD + 1)
        train_rows = [
            row for i, row in enumerate(rows, start=1) if i % CALIBRATION_PERIOD
        ] + empty_rows
        weights, biases = fit_softmax(*vectorize(train_rows), len(labels))

        holdout_features, holdout_labels = vectorize(
            rows[CALIBRATION_PERIOD - 1 :: CALIBRATION_PERIOD] + empty_rows[:1]
        )
        logits = holdout_features.times(weights) + biases
        temperature = fit_temperature(logits, holdout_labels)
        unknown_probs = softmax(logits / temperature)[
            holdout_labels == labels.index(UNKNOWN_LICENSE)
        ]
        is_family = ~np.isin(labels, [NO_LICENSE, UNKNOWN_LICENSE])
        max_family_probs = np.append((unknown_probs * is_family).max(axis=1), 0)
        return cls(
            labels,
            terms,
            weights / temperature,
            biases / temperature,
            max(
                float(np.quantile(max_family_probs, 1 - UNKNOWN_SLIP)), MIN_PROBABILITY
            ),
            [
                [
                    [term_to_id[t] for t in ngrams]
                    for family, ngrams in template_rows
                    if family == label and ngrams
                ]
                for label in labels
            ],
            [1 / label_counts[term] for term in terms],
        )

    def notices(
        self, text: Column | str, paragraph_break: str = PARAGRAPH_BREAK
    ) -> Column:
        """Return the license notices in a text of any length, in paragraph order.

        Each notice is a struct with the zero-based `paragraph_no`, the `family` (or `unknown`), the
        `predicted` label and its `probability`, the `similarity` to the closest template (the
        rarity-weighted fraction of its terms found in the paragraph) and the `paragraph` text. Ties
        go to the label that sorts first, and repeated notices are not deduplicated. Null or empty
        text yields an empty array.
        """
        paragraphs = F.transform(
            F.split(F.coalesce(text, F.lit("")), paragraph_break),
            lambda paragraph, i: F.struct(
                i.alias("no"),
                paragraph.alias("text"),
                _tokenize(paragraph).alias("words"),
            ),
        )
        # Skip paragraphs with none of these words, since they have no features to classify.
        keywords = sorted(
            {word for term in self.terms for word in term.split()} - STOP_WORDS
        )
        candidates = F.filter(
            paragraphs,
            lambda p: F.exists(
                p["words"], lambda word: index_of(keywords, word).isNotNull()
            ),
        )
        predictions = F.transform(candidates, self._classify)
        return F.filter(predictions, lambda prediction: prediction.isNotNull())

    def _classify(self, paragraph: Column) -> Column:
        """Return the notice struct for a paragraph, or null if it is not a license notice."""

        def classify_terms(term_ids: Column) -> Column:
            def add_term_weights(logits: Column, term_id: Column) -> Column:
                weights = lookup_by_index(
                    self.weights.round(6).tolist(), "array<double>", term_id
                )
                return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

            biases = array_literal(self.biases.tolist(), "double")
            return F.aggregate(
                term_ids,
                biases,
                add_term_weights,
                lambda logits: self._notice(paragraph, term_ids, logits),
            )

        terms = _unigrams_and_bigrams(paragraph["words"])
        vocab_indices = F.transform(terms, lambda term: index_of(self.terms, term))
        return _let(F.array_distinct(F.array_compact(vocab_indices)), classify_terms)

    def _notice(self, paragraph: Column, term_ids: Column, logits: Column) -> Column:
        max_logit = F.array_max(logits)
        label_index = (F.array_position(logits, max_logit) - 1).cast("int")
        predicted = lookup_by_index(self.labels, "string", label_index)
        probability = 1 / F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit)
        )
        overlaps = F.transform(
            lookup_by_index(self.templates, "array<array<int>>", label_index),
            lambda template: self._rarity(F.array_intersect(template, term_ids))
            / self._rarity(template),
        )
        similarity = F.coalesce(F.array_max(overlaps), F.lit(0.0))
        is_confirmed = (probability >= self.min_probability) & (
            similarity >= MIN_SIMILARITY
        )
        notice = F.struct(
            paragraph["no"].alias("paragraph_no"),
            F.when(is_confirmed, predicted).otherwise(UNKNOWN_LICENSE).alias("family"),
            predicted.alias("predicted"),
            probability.alias("probability"),
            similarity.alias("similarity"),
            paragraph["text"].alias("paragraph"),
        )
        return F.when(predicted != NO_LICENSE, notice)

    def _rarity(self, term_ids: Column) -> Column:
        return F.aggregate(
            term_ids,
            F.lit(0.0),
            lambda acc, term_id: acc
            + lookup_by_index(self.rarities, "double", term_id),
        )


def distinct_license_families(notices: Column | str) -> Column:
    """Return the sorted, distinct license families in an array of notices."""
    return F.array_sort(
        F.array_distinct(F.transform(notices, lambda notice: notice["family"]))
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    """Return the words followed by their bigrams."""
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words, F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it multiple times."""
    return F.transform(F.array(value), body)[0]


def _create_labelled_df(
    spark: SparkSession, rows: Sequence[tuple[str, str]]
) -> DataFrame:
    structs = ({"label": label, "text": text} for label, text in rows)
    return spark.range(1).select(
        F.inline(array_literal(structs, "struct<label string, text string>"))
    )


def _sample_terms(labelled_df: DataFrame, limit: int) -> list[tuple[str, list[str]]]:
    """Collect the label and distinct terms of up to `limit` rows, tokenized as at inference."""
    sample_df = (
        labelled_df.select("label", "text")
        .dropna()
        .orderBy(F.xxhash64("label", "text"))
        .limit(limit)
        .select(
            "label", F.array_distinct(_let(_tokenize("text"), _unigrams_and_bigrams))
        )
    )
    return [
        (label, [term for term in terms if not STOP_WORDS.issuperset(term.split())])
        for label, terms in sample_df.collect()
    ]
