"""The whole pipeline on a small folder of tables made up for the test."""

import random

import corpus_pipeline
from ledgerline.llm.bpe_transducer import decode
from ledgerline.llm.queries import vocabulary
from tests.llm.corpora import ODD_TEXTS, edited, sentence


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(12)
    texts = ["\n".join(sentence(rng, 25) for _ in range(6)) for _ in range(240)]
    toxic = set(rng.sample(range(240), 60))
    for i in toxic:
        texts[i] = texts[i].replace(" ", " blockhead ", 1)
    clean = [i for i in range(240) if i not in toxic]
    near = clean[5:15]
    for i in near:  # of one line, so that no passage of their copies goes first
        texts[i] = texts[i].replace("\n", " ")
    copies = {1000 + i: edited(rng, texts[i], 0.01) for i in near}
    whole = {2000 + i: texts[i] for i in clean[20:30]}
    odd = {3000 + i: t for i, t in enumerate(ODD_TEXTS)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in [*enumerate(texts), *copies.items(), *whole.items(), *odd.items()]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(0, 240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == corpus_pipeline.COLUMNS
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not kept[0] & toxic and len(kept[0] & set(clean)) >= 175
    assert not kept[1] & set(whole) and kept[1] >= kept[0] & set(clean)
    assert not kept[2] & set(copies) and kept[2] >= kept[1] & set(clean)

    result = corpus_pipeline.run(spark, str(tmp_path))
    sources = {r.doc_id: r.text for r in docs.collect()}
    back = decode(result, vocabulary("byte_bpe_multi_50k.tiktoken")).collect()
    assert len(back) > 100 and all(r.text == (sources[r.doc_id] or "") for r in back)


def test_near_copies_are_judged_row_by_row(spark):
    rng = random.Random(4)
    a, b, c, d, e = (sentence(rng, 120) for _ in range(5))
    near = f"{a} end"
    rows = [(1, a), (2, near), (None, a), (7, b), (7, b), (9, c), (9, near), (None, d), (None, d), (None, f"{d} end"), (None, e),
            (4, None), (4, None), (5, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == corpus_pipeline.COLUMNS
    kept = [(r.doc_id, r.text) for r in got.collect()]
    last = [row for row in kept if row in [(None, d), (None, f"{d} end")]]
    assert len(last) == 1
    assert sorted(map(str, kept)) == sorted(map(str, [(1, a), (7, b), (9, c), *last, (None, e), (4, None), (5, ""), (None, None)]))
