"""The stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def story(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture()
def root(spark, scratch_dir):
    """Tables with a benchmark item, and labels for the doc_ids 1 and 2."""
    spark.createDataFrame([("i1", story(99, 30))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


@pytest.fixture()
def frame(spark):
    def make(texts):
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)
    return make


# Ids are repeated and missing; all of these texts differ.
ODD = [(1, story(1)), (1, story(2)), (None, story(3)), (None, story(4)), (5, story(5))]


def test_every_row_is_judged_by_its_own_text(spark, root, frame):
    good = sorted(t for _, t in ODD)
    docs = frame([*ODD, (1, "too short"), (None, None), (5, "the same words " * 60)])
    assert sorted(r.text for r in pipeline.keep_good(spark, docs, root).collect()) == good
    docs = frame([*ODD, (5, story(1)), (None, story(2))])
    assert sorted(r.text for r in pipeline.keep_one_copy(spark, docs, root).collect()) == good
    docs = frame([*ODD, (1, f"{story(7)} {story(99, 30)}"), (None, story(99, 30))])
    assert sorted(r.text for r in pipeline.keep_uncontaminated(spark, docs, root).collect()) == good
    cut = pipeline.cut_repeated_passages(spark, frame([*ODD, (9, story(1))]), root).collect()
    assert sorted((r.text, r.n_chars) for r in cut) == sorted([*((t, len(t)) for t in good), ("", 0)])


def test_columns_and_empty_tables(spark, root, frame):
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, frame(ODD), root).dtypes == frame(ODD).dtypes
        assert stage(spark, frame([]), root).collect() == []
    assert pipeline.pack_sequences(spark, frame([]), root).collect() == []


def test_run_packs_what_is_left(spark, root, frame):
    frame([(i, story(i)) for i in range(1, 6)] + [(6, story(1)), (7, story(99, 60)), (8, "junk")]).write.parquet(f"{root}/documents.parquet")
    packed = pipeline.run(spark, root).collect()
    left = {r.doc_id for r in packed}
    assert left - {1, 6} == {2, 3, 4, 5} and len(left) == 5
    assert all(r.offset + r.length <= 2048 for r in packed)
