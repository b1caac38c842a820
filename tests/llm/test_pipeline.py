"""The stages from raw documents to packed sequences, on rows that share an id or have none."""

import gc
import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cambio.llm import repeated_text
from cambio.llm.token_ids import tokenizer_column


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents, three to an id and some without one; bad texts have a word of their own."""
    random, folder = np.random.default_rng(8), str(tmp_path_factory.mktemp("tables"))
    docs, labels = [], []
    for i in range(600):
        words = random.choice([f"word{j}" for j in range(60)], 40).tolist()
        good = i % 3 > 0
        text = " ".join(words if good else [*words, "vile"])
        docs.append((i if i < 400 else 1000 + i // 3 if i < 580 else None, text, "en", "a", len(text)))
        if i < 400:
            labels.append((i, int(good), 0))
    docs += [docs[-1], docs[450]]  # two exact copies
    names = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_only_bad_documents_and_copies_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, tables)
    want = sorted(row["text"] for row in docs.collect() if "vile" not in row["text"])
    assert sorted(row["text"] for row in good.collect()) == want
    once = corpus_pipeline.without_exact_copies(spark, good, tables)
    assert sorted(row["text"] for row in once.collect()) == sorted(set(want))
    assert corpus_pipeline.run(spark, tables).select("row_id").distinct().count() == len(set(want))


def test_stages_on_odd_columns(spark, tables):
    """Columns that have the stages' own names, no ``n_chars``, and rows that share their ``row_id``."""
    shared = " ".join(f"passage{i}" for i in range(60))
    one, two = (" ".join(f"{i}{x}" for i in range(60)) for x in "ab")
    texts = [(3, "same text"), (1, "same  text"), (None, "same text"), (2, None), (2, ""), (4, f"{one} {shared} end"), (5, f"{two} {shared} stop")]
    near = " ".join(f"w{i}" for i in range(200))
    texts += [(6, near), (7, near + " more")]
    docs = spark.createDataFrame([(i, text, "en", "a", 7, 7) for i, text in texts], "doc_id long, text string, lang string, source string, row_id int, _ int")
    once = corpus_pipeline.without_exact_copies(spark, docs, tables)
    assert sorted((r["doc_id"], r["text"] or "", r["row_id"], r["_"]) for r in once.collect()) == [
        (1, "same  text", 7, 7), (2, "", 7, 7), *((i, text, 7, 7) for i, text in texts[5:])
    ]
    apart = corpus_pipeline.without_near_copies(spark, once, tables)
    assert sorted(r["doc_id"] for r in apart.collect()) in ([1, 2, 4, 5, 6], [1, 2, 4, 5, 7])
    cut = corpus_pipeline.without_repeated_passages(spark, apart, tables)
    found = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert found[1] == "same  text" and found[4] == f"{one}end" and found[5] == f"{two}stop"
    places = corpus_pipeline.packed(spark, cut, tables).collect()
    assert sorted(r["doc_id"] for r in places) == sorted(found) and len({r["sequence_id"] for r in places}) == 1
    none = docs.where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_cutting_passages_takes_one_python_step(spark):
    """Each further step in a task is another Python worker for each core."""
    docs = spark.createDataFrame([(1, "é" * 150), (2, "a" + "é" * 150), (3, "")], "doc_id long, text string")
    cut = repeated_text.cut_repeats(docs, 201)
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Eval" not in plan and "UDF" not in plan
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {2: "a", 3: ""}


def test_workers_forget_words_with_the_tokenizer(spark):
    texts = spark.range(0, 64, 1, 8).selectExpr("concat('word', id) AS text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def memories(batches):
        for _ in batches:
            yield pa.record_batch({"n": [sum(type(x).__name__ == "LowerCaseMemory" for x in gc.get_objects())]})

    assert texts.select(tokenizer_column(spark, path)("text").alias("ids")).where("ids is not null").count() == 64
    assert {r["n"] for r in texts.mapInArrow(memories, "n long").collect()} == {0}
