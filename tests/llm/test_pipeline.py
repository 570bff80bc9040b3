"""Each stage of the corpus pipeline over odd rows. Texts and credentials are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def rows():
    pick = random.Random(1)
    prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(n))
    texts = [f"{prose(60)}\n{prose(30)}." for _ in range(30)]
    odd = [(100, None, None, None, None), (101, "", "en", "web", 0), (None, texts[0], None, None, 7), (102, "key: password=hunter2222 " + prose(40), "en", "web", 9)]
    every = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)] + odd
    return every + every[:4] + [(200 + i, texts[5], "de", "web", len(texts[5])) for i in range(6)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(30)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(rows(), SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found, none = stage(spark, docs, folder), stage(spark, docs.where("false"), folder)
    assert none.count() == 0 and none.columns == found.columns
    kept = found.collect()
    if name == "training sequences":
        assert len(kept) == docs.count()
        return
    assert found.columns == docs.columns
    if name == "distinct documents":
        words = [r["text"] for r in kept if r["text"]]
        assert len(words) == len(set(words)) == 31 and len(kept) == 32  # texts without words are one group
    if name in ("fresh lines", "without secrets"):
        assert len(kept) == docs.count()
    if name == "without secrets":
        assert not any("hunter2222" in (r["text"] or "") for r in kept)


def test_copies_leave_one_document_for_training(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = [r["doc_id"] for r in packed.where("piece = 0").collect()]
    assert ids and len([i for i in ids if i == 5 or i is not None and i >= 200]) <= 1
