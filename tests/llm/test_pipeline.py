"""The stages together on small tables: what should go goes, and clean documents stay."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_on_planted_cases(spark, tmp_path, vocabulary):
    passage = prose(9977, 60)
    rows = [(k, prose(k, 120), "en", "s", 0) for k in range(300)]
    rows += [(k, " ".join(w + "###" for w in prose(k, 100).split()), "en", "s", 0) for k in range(300, 360)]
    rows += [(400, rows[5][1], "en", "s", 0), (401, f"{prose(401, 50)} {passage} {prose(402, 50)}", "en", "s", 0)]
    rows += [(402, f"{prose(403, 70)}\n{passage}\n{prose(404, 20)} a.b@example.com", "en", "s", 0), (403, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 300)) for k in range(0, 360, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - {403} == {*range(300), 401, 402}
    assert all(texts[k] == rows[k][1] for k in range(300))
    assert passage in texts[401] and passage not in texts[402] and texts[402].endswith("<EMAIL>")

    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start))
    ids = np.frombuffer(b"".join(r.ids for r in pieces if r.doc_id == 7), "<u4").tolist()
    assert ids == Tokenizer.from_file(vocabulary).encode(texts[7]).ids + [0]
    assert {r.doc_id for r in pieces} == set(texts)
