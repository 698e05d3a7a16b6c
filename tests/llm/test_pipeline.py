"""The corpus pipeline, stage by stage, on the small tables and on odd rows."""

import corpus_pipeline
from tests.llm.helpers import documents


def test_each_stage_works_on_what_the_last_one_kept(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        counts.append(docs.count())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0 and counts[5] == counts[4]


def test_stages_take_odd_rows_and_clashing_columns(spark, sf001, scratch_dir):
    rows = documents(spark, ["same text here", "same text here", None, "", "other words", "other words"]).selectExpr(
        "IF(doc_id = 3, NULL, doc_id) doc_id", "text", "lang", "source", "n_chars", "1 key", "2 AS row", "3 spans", "4 bucket", "5 keep_doc", "6 pass", "7 AS `a.b`")
    docs = rows.union(rows)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for at, part in enumerate((docs, docs.limit(0))):
            out = stage(spark, part, sf001)
            out.write.parquet(f"{scratch_dir}/{number}-{at}")
            assert number == len(corpus_pipeline.STAGES) - 1 or out.columns == docs.columns
    kept = spark.read.parquet(f"{scratch_dir}/1-0").collect()
    assert sorted(r.text or "" for r in kept) == ["", "other words", "same text here"]


def test_copies_of_a_document_get_pieces_of_their_own(spark, sf001):
    docs = documents(spark, ["some words that come up again and again " * 20])
    rows = corpus_pipeline.encode(spark, docs.union(docs).union(docs), sf001).collect()
    assert len({tuple(r.ids) for r in rows}) == 3
