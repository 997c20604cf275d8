"""Stages of the corpus pipeline on small documents made up for the tests."""

import corpus_pipeline
from tollgate import session
from tollgate.llm import line_dedup

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_documents_emptied_by_repeated_passages_go(spark):
    passage = "\n".join(f"Line {i} of a passage that many documents share, long enough to count as repeated text." for i in range(8))
    texts = [passage, passage, "Words of its own come first in this one.\n" + passage, "", None, " \n", "A clean document."]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    left = {r.doc_id: r for r in corpus_pipeline.new_passages(spark, docs, "").collect()}
    assert sorted(left) == [0, 2, 3, 4, 5, 6]
    assert left[0].text == passage and left[2].text.strip() == "Words of its own come first in this one."
    assert left[2].n_chars == len(left[2].text) and left[6].text == "A clean document."


def test_passages_are_read_in_bounded_batches(spark):
    spark.conf.unset(session.BATCH_LIMIT)
    line_dedup.remove_repeated_chunks(spark.createDataFrame([(1, "One line.")], "doc_id bigint, text string"))
    assert spark.conf.get(session.BATCH_LIMIT) == str(session.BATCH_BYTES)


def test_passages_are_cut_once_although_emptied_documents_are_filtered(spark):
    docs = spark.createDataFrame([(1, "One line.", "en", "web", 9)], COLUMNS)
    plan = corpus_pipeline.new_passages(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
