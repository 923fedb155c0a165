"""The corpus pipeline as a whole, on documents made up for the test; the secrets in them are invented."""

import os
import random

import corpus_pipeline
from tokenledger.llm.queries import tokenizer_pieces
from tokenledger.llm.sentencepiece_codec import decode_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, kept boolean"


def run(spark, folder, rows, items):
    spark.createDataFrame([(i, text, "en", "host", len(text or ''), None, None) for i, text in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(1)
    words = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("nak", "rot", "sti", "len")]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(12)]
    item = " ".join(draw.choices(words, k=40))
    rows = list(enumerate(texts))
    rows += [(20, None), (21, ""), (22, "too short"), (23, "spam " * 100), (24, texts[0] + " tail"), (25, f"{texts[1][:300]} {item} {texts[2][-300:]}")]
    rows += [(26, " ".join(draw.choices(words, k=90)) + ' password = "Xk39fLq02mZp7Rt5"'), (3, texts[3]), (None, " ".join(draw.choices(words, k=80)))]
    encoded = run(spark, tmp_path, rows, [(1, item)])
    found = {row.doc_id: row.text for row in decode_ids(encoded, tokenizer_pieces()).collect()}
    assert set(found) == {*range(12), 26, None} and encoded.where("not exact").count() == 0
    assert "Xk39fLq02mZp7Rt5" not in found[26] and all(found[i] == texts[i] for i in range(12))


def test_empty_tables(spark, tmp_path):
    assert os.environ["TOKENIZER_DIR"] and run(spark, tmp_path, [], []).count() == 0
