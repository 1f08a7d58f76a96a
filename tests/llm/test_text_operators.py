"""The text operators against plain versions of what they compute, on small rows with odd ones among them.

All texts are made up for these tests.
"""

import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from memberstar.llm import id_store, language, mixing, near_duplicates, packing, passages, quality, tokens, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, ids string, size string, _offences string, spans string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


PASSAGE = prose(99, 60)
TEXTS = {
    1: prose(1, 120), 2: prose(1, 120), 3: prose(1, 118) + " other end", 4: None, 5: "", 6: " \n\t ", 7: "word",
    8: "Word", 9: prose(2, 40) + "\n" + PASSAGE + "\n" + prose(3, 40), 10: prose(4, 70) + ". " + PASSAGE + " " + prose(5, 30),
    11: "a  b   c\n d \u00a0 e's 12,5 <|endoftext|> " + "\u00e9t\u00e9 \u4f60\u597d\u4e16\u754c " * 3, 12: "same line\n" * 30,
    13: prose(6, 4000), 14: "x" * 5000, 15: "### $$$ *** " * 20,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if i % 2 else "bb", None if i == 3 else f"s{i % 3}", "x", "x", "x", "x") for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3)  # the first row repeats


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4") for i, t in TEXTS.items()}


def test_pieces_rebuild_every_document(docs, empty, library_ids):
    rows = packing.pack_documents(docs, tokens.default_tokenizer_file(), length=64).collect()
    filled = Counter()
    for r in rows:
        whole = np.append(library_ids[r.doc_id], 0).astype("<u4")
        assert bytes(r.ids) == whole[r.start : r.start + r.length].tobytes() and r.doc_tokens == len(whole)
        filled[r.sequence_id] += r.length
    assert sum(filled.values()) == sum(len(x) + 1 for x in library_ids.values()) + len(library_ids[1]) + 1
    assert sorted(filled) == list(range(len(filled))) and all(filled[s] == 64 for s in list(filled)[:-1] if s != max(filled))
    assert packing.pack_documents(empty, tokens.default_tokenizer_file()).count() == 0


def test_sequences_join_pieces_in_order(docs):
    pieces = packing.pack_documents(docs, tokens.default_tokenizer_file(), length=64)
    for r in packing.join_sequences(pieces).collect():
        assert len(r.ids) == 4 * r.n_tokens and r.offsets == sorted(r.offsets) and len(r.doc_ids) == len(r.offsets)


def test_store_returns_every_document_by_key(spark, docs, empty, library_ids, tmp_path):
    shards = id_store.write_store(docs.dropDuplicates(["doc_id"]), f"file://{tmp_path}/store", tokens.default_tokenizer_file())
    start, expected = 0, {}
    for i in sorted(library_ids):
        ids = np.append(library_ids[i], 2).astype("<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in id_store.read_records(shards).collect()} == expected
    keys = spark.createDataFrame([(3,), (13,), (777,), (None,)], "doc_id bigint")
    assert {r.doc_id: tuple(r)[1:] for r in id_store.look_up(shards, keys).collect()} == {i: expected[i] for i in (3, 13)}
    nothing = id_store.write_store(empty, f"file://{tmp_path}/none", tokens.default_tokenizer_file())
    assert id_store.read_records(nothing).count() == 0


def test_key_index_knows_its_keys_only():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    index = id_store.KeyIndex.build(keys[::2], np.arange(len(keys[::2])))
    assert (index.find(keys[::2]) == np.arange(len(keys[::2]))).all()
    assert (index.find(keys[1::2]) >= 0).sum() <= 1


def test_quality_measures(docs, empty):
    for r in quality.judge_quality(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(quality.SYMBOLS, text))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality.judge_quality(empty).count() == 0


def test_agreeing_rules_gain_weight():
    _, weights = quality.fit_vote_weights([((1, 1, 1), 900), ((-1, -1, 1), 80), ((1, 1, -1), 20)])
    assert weights[0][-1] < -2 and weights[1][-1] < -2 and weights[2][-1] > weights[0][-1]


def test_near_copies_form_groups(docs, empty):
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, words=4).collect()}
    assert {i: g for i, (_, g) in groups.items() if g != i} == {2: 1, 3: 1, 8: 7}
    assert groups[4] == (0, 4) and groups[7] == (1, 7) and groups[1][0] == 117
    assert near_duplicates.remove_near_duplicates(docs).count() == len(TEXTS) - 3 + 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_links_between_groups_match_all_pairs(spark):
    rng, base = random.Random(3), prose(7, 60).split()
    texts = {i: " ".join(w if rng.random() > 0.03 else f"w{i}" for w in base) for i in range(80)}
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(57)} for i, t in texts.items()}
    group = dict.fromkeys(texts)
    for i in texts:
        reached, waiting = {i}, [i]
        while waiting:
            a = waiting.pop()
            new = {b for b in texts if b not in reached and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])}
            reached |= new
            waiting += new
        group[i] = min(reached)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), words=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == group


def test_estimate_is_near_the_true_similarity(spark):
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    packed = [near_duplicates.pack_low_bits(near_duplicates.minima(near_duplicates.mix(x + np.uint64(1)))).tolist() for x in (a, b)]
    df = spark.createDataFrame([packed], "a array<bigint>, b array<bigint>")
    assert abs(df.select(near_duplicates.estimated_similarity(df.a, df.b)).first()[0] - 800 / 1200) < 0.15


def test_shared_passage_is_found_and_cut(docs, empty):
    found = [r for r in passages.repeated_passages(docs).collect() if r.doc_id == 10]
    assert len(found) == 1 and found[0].first_doc_id == 9 and found[0].n_words >= 35
    assert TEXTS[10][found[0].start : found[0].start + found[0].length] in PASSAGE
    left = {r.doc_id: r.text for r in passages.remove_passages(docs, passages.repeated_passages(docs)).collect()}
    assert left[9] == TEXTS[9] and left[4] is None and left[13] == TEXTS[13] and 2 not in left
    assert len(left[10]) == len(TEXTS[10]) - found[0].length
    assert passages.repeated_passages(empty).count() == 0


def test_spans_cover_and_link_all_chunks_of_a_text():
    for text in [prose(i, 17 + i) for i in range(60)] + ["same line\n" * 30 + prose(1, 30) + " x" * 40 + " y" * 40]:
        _, _, word, n_words, _ = passages.chunk_spans(text)
        reached = 0
        for at, n in sorted(zip(word.tolist(), n_words.tolist())):
            assert n >= passages.FEWEST_WORDS and (at < reached or at == reached == 0)
            reached = max(reached, at + n)
        assert reached == len(text.split())


def test_phrases_of_different_documents_are_no_passage(spark):
    words = prose(200, 80).split()  # each earlier text has 15 of them in a row
    texts = [f"{prose(300 + i, 30)} {' '.join(words[i : i + 15])} {prose(400 + i, 30)}" for i in range(66)] + [" ".join(words)]
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), fewest_words=16)
    assert found.collect() == []


def test_passages_are_the_runs_of_words_that_a_search_finds(spark):
    planted = {20: 100, 30: 60, 60: 40}
    texts, expected = {}, {}
    for n in (n for n, count in planted.items() for _ in range(count)):
        i = 2 * len(expected) + 1
        shared = prose(5000 + i, n)
        texts[i] = f"{prose(6000 + i, 40)} {shared} {prose(7000 + i, 25)}"
        texts[i + 1] = f"{prose(8000 + i, 33)} {shared} {prose(9000 + i, 50)}"
        expected[i + 1] = n
    texts |= {1001: prose(4000, 12), 1002: prose(4000, 12) + " " + prose(4001, 40), 1003: None, 1004: ""}
    found = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    runs = {}  # by a plain search: every document's rows of the fewest words that an earlier one has
    earliest = {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        for at in range(len(words) - passages.FEWEST_WORDS + 1):
            run = tuple(words[at : at + passages.FEWEST_WORDS])
            if earliest.setdefault(run, i) < i:
                runs.setdefault(i, set()).update(range(at, at + passages.FEWEST_WORDS))
    hits = Counter()
    for r in found:
        before = len(texts[r.doc_id][: r.start].split())
        assert set(range(before, before + r.n_words)) <= runs[r.doc_id] and r.first_doc_id == r.doc_id - 1
        assert len(texts[r.doc_id][r.start : r.start + r.length].split()) == r.n_words
        hits[expected[r.doc_id]] += 1
    assert all(0.9 * count <= hits[n] <= count for n, count in planted.items()), hits


def test_languages_of_held_out_texts(spark, docs, empty):
    def text(i):
        return " ".join(random.Random(i).choices(["the", "and", "house", "with"] if i % 2 else ["der", "und", "haus", "mit"], k=12))

    train = spark.createDataFrame([(i, text(i), "en" if i % 2 else "de") for i in range(60)], "doc_id bigint, text string, lang string")
    names, costs = language.fit_languages(train)
    asked = spark.createDataFrame([(i, text(i)) for i in range(100, 120)] + [(1, None), (2, ""), (3, "12 !?")], "doc_id bigint, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(asked, names, costs).collect()}
    assert all(got[i][0] == ("en" if i % 2 else "de") for i in range(100, 120))
    assert [got[i] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert language.predict_languages(empty, names, costs).count() == 0
    assert {r.lang_pred for r in language.predict_languages(docs, *language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_clause_patterns():
    assert toxicity.clause_pattern("ooi") == "insult" and toxicity.clause_pattern("yoi") == "aimed insult"
    assert toxicity.clause_pattern("yonoi") == "denied insult" and toxicity.clause_pattern("nooooi") == "insult"
    assert toxicity.clause_pattern("ryi") == "denied insult"
    assert toxicity.clause_pattern("t") is None and toxicity.clause_pattern("toy") == "aimed threat"
    assert toxicity.clause_pattern("yot") is None and toxicity.clause_pattern("toooy") is None and toxicity.clause_pattern("aooot") == "aimed threat"


HARMLESS = [
    "Vous êtes en retard.", "You need a stable connection.", "The trash is full. Take the trash out.", "You can kill the process.",
    "Kill the process before you leave the room.", "She wants to shoot a film about clowns.", "Der Stab liegt neben dir.", "Du bist stabil im Netz.",
    "Sie sind zu spät, der Müll ist voll.", "Vous avez une connexion stable.", "Tu peux tuer le processus.", "Tienes una conexión estable.",
    "Usted puede matar el proceso.", "They killed time with your chess set.",
]
THREATENING = ["I will kill you.", "Ich werde dich umbringen!", "je vais te tuer", "Te voy a matar."]


def test_harmless_sentences_and_threats_with_and_without_labels(spark):
    # made-up labels in which some words mark toxic texts, "trash" among them
    words = ["trash", "idiot", "blargo", "scum", "zorvek"]
    rows = [(i, prose(i, 40) + (" " + " and ".join(random.Random(i).sample(words, 3)) if i % 8 == 0 else "")) for i in range(800)]
    corpus = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(800)], "doc_id bigint, toxic int")
    for model in (toxicity.fit_toxicity(corpus, labels), toxicity.fit_toxicity(corpus, labels.limit(0))):
        reader = toxicity.ClauseReader(model.insults, model.hints)
        scores = {t: model.score(reader.count(t)) for t in HARMLESS + THREATENING}
        assert [t for t in HARMLESS if scores[t] >= toxicity.THRESHOLD] == []
        assert [t for t in THREATENING if scores[t] < toxicity.THRESHOLD] == []


@pytest.mark.parametrize("word", ["d'idiot", "l\u2019imb\u00e9cile", "'idiot'", "_idiot_", "pseudo-idiot", "2idiot", "\u00b2idiot"])
def test_insults_inside_a_word_count(word):
    reader = toxicity.ClauseReader()
    assert reader.count(f"so {word} there") == [1, 0, 0, 0, 0]
    assert reader.count(f"'you' {word}") == [0, 1, 0, 0, 0]
    assert reader.count(f"that isn't {word}") == [0, 0, 1, 0, 0]


def test_long_clauses_are_read_from_their_start():
    reader = toxicity.ClauseReader()
    far = " word" * 500
    assert reader.count(f"dich{far} kill") == [0, 0, 0, 0, 1]
    assert reader.count(f"they said{far} idiot") == [0, 0, 1, 0, 0]
    assert reader.count(f"idiot, you{far} idiot. scum") == [2, 1, 0, 0, 0]


def test_words_of_a_rare_language_are_learned(spark):
    rows = [("common blargo", 1)] * 500 + [("rare zorvek", 1)] * 6 + [("common rare words", 0)] * 1500
    sure, _ = toxicity.learned_stems(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"blargo", "zorvek"} <= {*sure}


def test_toxic_texts_are_removed(spark, docs, empty):
    def text(i):  # every sixth text insults somebody
        return prose(i, 30) + (" you idiot, worthless scum. stupid clown" if i % 6 == 0 else " good end")

    corpus = spark.createDataFrame([(i, text(i), "x") for i in range(240)] + [(999, None, "x")], "doc_id bigint, text string, extra string")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(120)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(corpus, labels)
    left = {r.doc_id for r in toxicity.remove_toxic(corpus, model).collect()}
    assert left == {i for i in range(240) if i % 6} | {999}
    assert toxicity.remove_toxic(docs, model).columns == docs.columns
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_targets_are_shared_by_weight_below_the_cap(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 50), ("d", 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # weights a 5, b 2, c 1, d 5, null 2; a, d and null stop at twice their size, b and c share the rest of 3225 as 2 to 1
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 200, "b": 1950, "c": 975, None: 100, "d": 0}
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(TEXTS) + 1 and all(0 <= r.mix.copies <= 2 for r in mixed)
    assert mixing.take_copies(mixing.mix_sources(docs)).count() == sum(r.mix.copies for r in mixed)
    assert mixing.mix_sources(empty).count() == 0


def test_taken_copies_equal_a_plain_count(docs):
    for r in mixing.mix_sources(docs).collect():
        assert r.mix.size == len(WORD.findall(r.text or ""))
        seed = 42  # Spark's own, from which the columns are hashed one after the other
        for part in (struct.pack("<i", mixing.SEED), struct.pack("<q", r.doc_id), r.text and r.text.encode()):
            seed = seed if part is None else xxhash.xxh64(part, seed=seed).intdigest()
        rate = r.mix.target / r.mix.source_size if r.mix.source_size else 0
        assert r.mix.copies == int(rate) + ((seed >> 11) / 2**53 < rate % 1)


def test_columns_with_the_names_of_results(docs):
    named = docs.selectExpr("*", "1 AS mix", "2 AS _spans", "3 AS _span_id", "4 AS _doc", "5 AS _text", "6 AS judged", "text AS url")
    cut = passages.remove_passages(named, passages.repeated_passages(named))
    assert cut.columns == named.columns and {(r._spans, r._span_id, r._doc, r._text) for r in cut.collect()} == {(2, 3, 4, 5)}
    assert all(r.mix.copies <= 2 for r in mixing.mix_sources(named).collect())
    assert {r.judged.verdict for r in url_rules.judge_urls(named, named.sparkSession.createDataFrame(url_rules.SITE_RULES, url_rules.RULE_SCHEMA)).collect()} == {"allow"}
