import os
from urllib.parse import urlparse

import corpus_pipeline
from eventide.llm.texts import Handover, documents, stored


def test_stages_on_odd_documents(spark, odd_documents, no_documents):
    for docs in (odd_documents, no_documents):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, ""), "test")
            if name != "sequence packing":
                assert docs.columns == columns


def test_one_row_of_each_near_duplicate_group_stays(spark, make_documents):
    """Repeated rows, groups in which some or all documents lack an id, and one text alone."""
    same, other, third = ("the same words again " * 9, "quite another text about boats " * 9, "nobody knows who wrote this line " * 9)
    texts = [(7, same), (7, same), (3, same + "\n"), (None, same), (None, other), (None, other + " "), (None, other), (5, third), (None, None), (None, "")]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, make_documents(texts), "").collect()
    assert sorted((str(r.doc_id), (r.text or "").strip()) for r in kept) == sorted([("3", same.strip()), ("None", other.strip()), ("5", third.strip()), ("None", "")])


def test_documents_without_labels_stay(spark, make_documents):
    docs = make_documents([(1, "some words"), (2, "漢字"), (3, "12 + 3"), (4, ""), (None, None), (None, "no id")], lang=None)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"some words", "漢字", "no id"}


def test_clean_documents_stay(spark, data_dir):
    """Only documents without letters go for their language, no document is
    lost with its lines, and one of each near-duplicate group stays."""
    tables = f"{data_dir}/sf0.01"
    docs = documents(spark, tables)
    known = stored(corpus_pipeline.keep_known_languages(spark, docs, tables), "test")
    assert known.count() == docs.filter("text rlike '\\\\p{L}'").count()
    shorter = stored(corpus_pipeline.drop_repeated_lines(spark, known, tables), "test")
    assert shorter.count() == known.count() and shorter.filter("n_chars <> length(text)").count() == 0
    single = stored(corpus_pipeline.keep_one_of_near_duplicates(spark, shorter, tables), "test")
    found = corpus_pipeline.simhash.near_duplicates(shorter)
    assert single.count() == found.select("root").distinct().count()


def test_run_packs_what_the_stages_keep(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.filter("sequence is not null").count() > 0


def test_only_the_latest_result_is_kept(spark):
    results = Handover(spark, "test")
    rows = spark.range(5)
    for _ in range(3):
        before, rows = rows, results.store(rows.selectExpr("id + 1 as id"))
    assert sorted(r.id for r in rows.collect()) == [3, 4, 5, 6, 7]
    assert not any(os.path.exists(urlparse(file).path) for file in before.inputFiles())
