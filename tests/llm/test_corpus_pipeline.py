"""The whole preparation of a small corpus, stage by stage. All texts are made up for this test."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from memberstar.llm import tokens
from memberstar.sources.scratch import write_scratch
from tests.llm.test_text_operators import PASSAGE, prose

INSULT = " you idiot, worthless scum. stupid clown"


def test_each_stage_takes_effect(spark, tmp_path):
    texts = {i: prose(i, 60) + (INSULT if i % 6 == 0 else " good end") for i in range(1, 61)}
    texts |= {101: texts[1], 102: texts[2] + " more", 103: prose(103, 40) + " " + PASSAGE, 104: prose(104, 40) + " " + PASSAGE, 105: None, 106: ""}
    rows = [(i, t, "en", None if i == 105 else f"s{i % 2}", len(t or ""), "kept") for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(1, 61)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    after = {}
    for name, stage in corpus_pipeline.STAGES:
        table = after[name] = write_scratch(stage(spark, table, str(tmp_path)), "stage")
    *documents, packed = after.values()
    assert all(d.columns == ["doc_id", "text", "lang", "source", "n_chars", "extra"] for d in documents)

    clean = {i for i in texts if i > 60 or i % 6}
    assert {r.doc_id for r in after["toxicity"].collect()} == clean
    assert {r.doc_id for r in after["near duplicates"].collect()} == clean - {101, 102}
    cut = {r.doc_id: r.text for r in after["repeated passages"].collect()}
    assert set(cut) == clean - {101, 102}
    assert {i for i, t in cut.items() if t != texts[i]} == {104} and len(cut[104]) < len(texts[104]) - len(PASSAGE) / 2

    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    taken = [np.append(tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0) for r in after["mixing"].collect()]
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in packed.collect()])
    assert sorted(ids) == sorted(np.concatenate(taken))
