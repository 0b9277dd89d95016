import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from tricorne.llm.lm_scoring import LatticeModel


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS[:7],
        "Twice TWICE",
        "Twice TWICE",
        *(random_text(rng, 60) for _ in range(60)),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return LatticeModel.fit(
        table(spark, list(enumerate(training)), clashing=["word", "count"]),
        prior_uses=100,
    )


def test_model_probabilities_sum_to_one(model):
    assert np.exp(model.log_weights).sum() + math.exp(model.log_end) == pytest.approx(1)


@pytest.mark.parametrize("common_words", [0, 50, 250_000])
def test_scores_match_reference_implementation(
    spark, as_if_large, model, training, common_words
):
    counts = Counter(token for text in training for token in tokenize(text))
    log_weights = dict(zip(model.pieces, model.log_weights))
    total_tokens = counts.total()

    @cache
    def log_probability(word):
        word_bytes, forward = b" " + word, [0.0]
        for end in range(1, len(word_bytes) + 1):
            starts = range(max(0, end - 60), end)
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[i] + log_weights.get(word_bytes[i:end], -np.inf)
                        for i in starts
                    ]
                )
            )
        return forward[-1]

    rows = [
        (None, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *training[7:12], "unseen ka " * 100_000]),
        (99, "a b"),
        (99, "a b"),
    ]
    docs = table(spark, rows, clashing=["row", "score", "rare"])
    actual = model.score(docs, common_words=common_words).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        score = (sum(map(log_probability, tokens[:-1])) + model.log_end) / math.log(10)
        assert row[:4] == (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total_tokens,
        )
        assert row[4:] == pytest.approx((base_score, score), rel=1e-9)


def test_training_increases_likelihood_of_unseen_in_domain_text(spark, model, training):
    text = random_text(random.Random(1), 300)
    docs = table(
        spark, [(0, text), (1, "".join(random.Random(2).sample(text, len(text))))]
    )
    baseline_model = LatticeModel.fit(table(spark, list(enumerate(training))), passes=0)
    in_domain_score, scrambled_score = (
        row.score for row in sorted(model.score(docs).collect())
    )
    baseline_score = min(baseline_model.score(docs).collect()).score
    assert (
        in_domain_score > 0.8 * baseline_score
        and in_domain_score > 0.7 * scrambled_score
    )


def test_handles_empty_tables(spark, model):
    assert model.score(table(spark, [])).collect() == []
    (row,) = (
        LatticeModel.fit(table(spark, []))
        .score(table(spark, [(1, "two words")]))
        .collect()
    )
    assert (
        row[:4] == (1, 3, 0, 0)
        and row.base_score == pytest.approx(0)
        and -30 < row.score < 0
    )
