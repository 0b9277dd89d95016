"""Tests for saving and loading models. All texts and vectors are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table
from tricorne.llm.language_id import LanguageIdentifier
from tricorne.llm.lm_scoring import LatticeModel
from tricorne.llm.nearest_neighbors import HammingIndex


def test_language_identifier_round_trip_preserves_dictionaries_and_order(
    spark, tmp_path
):
    model = LanguageIdentifier({"zz": " été 東京 ".encode(), "aa": b" ka lo "})
    model.save(spark, str(tmp_path))
    assert [*LanguageIdentifier.load(spark, str(tmp_path)).dictionaries.items()] == [
        *model.dictionaries.items()
    ]
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds a LanguageIdentifier"):
        HammingIndex.load(spark, str(tmp_path))


@pytest.mark.parametrize("training", ["doc_id % 2 = 0", "false"])
def test_loaded_lattice_model_returns_same_scores_after_scratch_table_release(
    spark, tmp_path, training
):
    rng = random.Random(0)
    docs = table(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 30) for _ in range(20))])],
    )
    model = LatticeModel.fit(docs.filter(training), passes=1)
    expected = np.array(sorted(model.score(docs).collect()))
    model.save(spark, str(tmp_path))
    model.words.release()
    assert np.array(
        sorted(LatticeModel.load(spark, str(tmp_path)).score(docs).collect())
    ) == pytest.approx(expected)


def test_loaded_index_returns_same_neighbors_after_scratch_table_release(
    spark, tmp_path
):
    embeddings = np.random.default_rng(0).normal(size=(200, 8))
    vectors = table(
        spark,
        [*enumerate(embeddings.tolist())],
        "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    )
    index = HammingIndex.build(vectors)
    expected = sorted(index.search(vectors).collect())
    index.save(spark, str(tmp_path))
    index.entries.release()
    loaded_index = HammingIndex.load(spark, str(tmp_path))
    loaded_index.entries.release()
    assert (
        sorted(loaded_index.search(vectors).collect()) == expected
        and len(expected) == 1000
    )
