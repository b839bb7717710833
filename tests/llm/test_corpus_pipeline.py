"""The stages from raw documents to packed sequences, each on small tables that the tests build."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

random = np.random.default_rng(8)
WORDS = ["".join(random.choice(list("abcdeistn"), random.integers(2, 9))) for _ in range(3000)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, bucket string, label int"


def prose(n: int) -> str:
    return " ".join(random.choice(WORDS, n))


def row(doc_id: int | None, text: str | None) -> tuple:
    """A document with columns named like those that the stages use themselves."""
    return (doc_id, text, "en", "web", None if text is None else len(text), 0.5, 7, "b", 1)


ODD_ROWS = [row(None, None), row(None, prose(50)), row(900, None), row(901, ""), row(902, " \n\t "), row(903, "one"), (904, prose(40), *[None] * 7)]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A tables folder: good, bad and toxic documents with labels, copies, a shared passage and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    # "grumblefoo" is an insult made up for the test.
    good = [row(i, prose(80)) for i in range(300)]
    bad = [row(i, prose(80).upper().replace(" ", "!! ")) for i in range(300, 450)]
    toxic = [row(i, f"{prose(40)} grumblefoo {prose(40)}") for i in range(450, 600)]
    passage = prose(60)
    copies = [row(600 + i, good[0][1]) for i in range(3)]
    sharing = [row(610 + i, f"{prose(40)} {passage} {prose(40)}") for i in range(2)]
    long = [row(620, prose(60_000))]
    rows = good + bad + toxic + copies + sharing + long + ODD_ROWS + [good[5]]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 300 <= i < 450), int(450 <= i < 600)) for i in range(600)] + [(None, 1, 0), (5, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(frame) -> set:
    return {r.doc_id for r in frame.select("doc_id").collect()}


def test_each_stage_decides_on_all_that_the_one_before_kept(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    kept = stages["quality"](spark, docs, corpus).checkpoint()
    assert kept.schema == docs.schema
    assert len(ids(kept) & set(range(300, 450))) < 5 and len(ids(kept) & set(range(300))) > 290

    clean = stages["toxicity"](spark, docs, corpus).checkpoint()
    assert clean.schema == docs.schema
    assert len(ids(clean) & set(range(450, 600))) < 5 and len(ids(clean) & set(range(300))) > 290

    single = stages["near_duplicates"](spark, docs, corpus).checkpoint()
    assert single.schema == docs.schema
    assert ids(docs) - ids(single) == {600, 601, 602}

    cut = stages["repeats"](spark, docs, corpus).checkpoint()
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.where("doc_id IS NOT NULL").collect()}
    assert len(texts[610].split()) == 140 and len(texts[611].split()) == 80 and texts[600] == "" and texts[900] is None

    packed = stages["packing"](spark, docs, corpus)
    assert ids(packed) == ids(docs)


def test_the_rest_of_a_text_keeps_its_layout(spark, corpus):
    passage = prose(30)
    before = [f" {prose(3)}\n\n{prose(2)}\t\r\n" for _ in range(4)]
    after = [f"{prose(2)}\n {prose(3)} \n" for _ in range(4)]
    texts = [passage, f"{before[1]}{passage}\n{after[1]}", f"{passage}  {after[2]}", f"{before[3]}{passage}"]
    docs = spark.createDataFrame([row(i, text) for i, text in enumerate(texts)], COLUMNS)
    cut = {r.doc_id: r.text for r in dict(corpus_pipeline.STAGES)["repeats"](spark, docs, corpus).collect()}
    assert cut == {0: passage, 1: before[1] + after[1], 2: after[2], 3: before[3]}


def test_near_copies_go_from_a_similarity_of_four_fifths_on(spark, corpus):
    first, other = prose(104).split(), prose(104).split()
    # Each changed word changes 5 of 100 shingles: 90 of 110 are shared after two, 85 of 115 after three.
    near = [f"changed{i}" if i in (30, 70) else word for i, word in enumerate(first)]
    far = [f"changed{i}" if i in (20, 50, 80) else word for i, word in enumerate(other)]
    docs = spark.createDataFrame([row(i, " ".join(words)) for i, words in enumerate((first, near, other, far))], COLUMNS)
    assert ids(dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, corpus)) == {0, 2, 3}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_takes_empty_and_unlabelled_tables(spark, corpus, tmp_path, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert stage(spark, docs.where("false"), corpus).count() == 0
    spark.read.parquet(f"{corpus}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    odd = spark.createDataFrame(ODD_ROWS, COLUMNS)
    # Without labels nothing tells good from bad, so no document goes.
    assert stage(spark, odd, str(tmp_path)).select("doc_id").distinct().count() == odd.select("doc_id").distinct().count()


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    left = ids(packed)
    assert {0, 610, 611, 620} <= left and not left & {600, 601, 602}
    held = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048")
    assert held.count() == 0


def test_only_texts_with_copies_are_shuffled(spark, corpus):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    folders = env.blockManager().diskBlockManager().localDirsString()

    def shuffled() -> dict:
        return {file: file.stat().st_size for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    texts = [prose(3000) for _ in range(200)]
    texts += [f"{texts[0]} {prose(5)}", f"{prose(3000)} {texts[1][:600]}"]
    docs = spark.createDataFrame([row(i, text) for i, text in enumerate(texts)], COLUMNS).repartition(4).checkpoint()
    stages, least = dict(corpus_pipeline.STAGES), sum(map(len, texts)) / 4

    before = shuffled()
    assert ids(docs) - ids(stages["near_duplicates"](spark, docs, corpus)) == {200}
    assert sum(size for file, size in shuffled().items() if file not in before) < least

    cut = stages["repeats"](spark, docs, corpus)  # has compared the windows
    before = shuffled()
    left = {r.doc_id: r.text for r in cut.collect()}
    assert {i for i, text in enumerate(texts) if left[i] != text} == {200, 201}
    assert sum(size for file, size in shuffled().items() if file not in before) < least
