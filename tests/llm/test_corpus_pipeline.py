"""All stages of the corpus pipeline on a small made-up table with copies, odd texts and clashing columns."""

import random

import corpus_pipeline

WORDS = {"en": "the of and river house walks under light seven morning", "de": "der und die haus unter sieben licht morgen geht fluss"}


def test_all_stages(spark, tmp_path):
    draw = random.Random(6)
    rows = []
    for i in range(240):
        lang = "en" if i % 2 else "de"
        words = draw.choices(WORDS[lang].split(), k=60)
        if i % 3 == 0:  # low quality: shouted and broken
            words = [w.upper() + "!!!" for w in words]
        rows.append((i, " ".join(words), lang, f"s{i % 3}", len(words), "theirs", i % 3 > 0))
    copies = [(1000 + r[0], r[1] + " end", *r[2:]) for r in rows if r[6]][:20]
    odd = [(2000 + k, t, None, None, 0, "theirs", True) for k, t in enumerate([None, "", " \n", "123 456 ??"])]
    docs = spark.createDataFrame([r[:6] for r in rows + copies + odd],
                                 "doc_id long, text string, lang string, source string, n_chars int, _score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[6]), 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept, good = {r.doc_id for r in out}, {r[0] for r in rows if r[6]}
    assert len(kept & good) > 0.5 * len(good) and len(kept - good) < 0.1 * len(good)
    assert not kept & {r[0] for r in odd} and not kept & {r[0] for r in copies}
    assert all(r.exact and r.piece_ids and r._score == "theirs" for r in out)
    assert len({r.mix_position for r in out}) == len(out)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
