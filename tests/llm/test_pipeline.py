import os

import corpus_pipeline
from tests.llm.helpers import documents, prose


def test_stages_follow_each_other(spark, tmp_path):
    # Made-up texts: a third shout, and some repeat.
    texts = [prose(i % 90, 70) if i % 3 else prose(i, 70).upper().replace(" ", "!! ") for i in range(120)]
    docs = documents(spark, texts, [f"s{i % 4}" for i in range(120)]).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality", "0 toxic").write.parquet(
        os.path.join(tmp_path, "labels.parquet")
    )
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.keep(stage(spark, before, str(tmp_path)), "stage")
        assert after.columns == docs.columns, name
        before = after
    assert before.where("doc_id % 3 = 0").count() <= 3
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0
    assert packed.agg({"length": "max"}).first()[0] <= 2048


def test_empty_documents(spark, tmp_path):
    docs = documents(spark, ["a"]).limit(0).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
