"""Text operators on small tables with nulls, empty and repeated rows. All texts are made up for these tests."""

from __future__ import annotations

import gc
import random
import string
import weakref
import zlib
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import byte_pairs, language, licenses, near_duplicates, packing, secrets, token_counts, toxicity
from blotter.llm.workers import blocks, tokenizer_file

WORDS = "the of and river stone cloud lamp window garden paper silver quiet morning letter bridge".split()
SCHEMA = "doc_id long, text string, lang string, extra int"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", ".\n"]).rstrip("\n") for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 80)
    rows = [(i, prose(i, 5 + 7 * i), "en", 0) for i in range(2, 40)]
    rows += [(50, base, "en", 0), (51, base, "en", 0), (52, base + " end", "en", 0), (53, base.upper(), "en", 0)]
    rows += [(60, None, None, 0), (61, "", "en", 0), (62, " \n\t ", "en", 0), (63, "12 34", None, 0), (50, base, "en", 0), (None, "no id here", "en", 0)]
    rows += [(70, prose(5, 9000), "en", 0), (71, "a  b\n\n<|endoftext|>é 日本 don't ,, x", "en", 0)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_every_token_lies_in_one_full_sequence(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs.where("doc_id <> 50")).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, own in by_doc.items():
        ids, at = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], 0
        for p in sorted(own, key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(array("I", ids[at : at + p["length"]]).tobytes())
            at += p["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_ids_of_a_letter_that_becomes_two():
    path = tokenizer_file("word_bpe_49k.json")
    text = "in İstanbul, Straße and ÉTÉ"
    assert array("I", packing.RunIds(path).of(text)).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_fullest_combination_matches_brute_force():
    r = random.Random(3)
    for _ in range(200):
        counts = {r.randrange(1, 30): r.randrange(1, 4) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = packing.fullest(counts, sorted(counts), 50)
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 50)


def test_ids_and_texts_are_those_of_the_library(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pairs = byte_pairs.BytePairs(tokenizer_file("byte_bpe_50k.json"))
    for row in docs.collect():
        ids = pairs.encode(row["text"] or "")
        assert ids.tolist() == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert pairs.decode(ids) == (row["text"] or "")
    assert byte_pairs.round_trips(docs).count() == docs.count()


def test_counts_after_edits_are_those_of_the_new_text():
    pairs = byte_pairs.BytePairs(tokenizer_file("byte_bpe_50k.json"))
    r = random.Random(4)
    for seed in range(100):
        text = prose(seed, 30) + "  \n x"
        tree = token_counts.count_tree(pairs, text)
        for _ in range(5):
            text, _ = token_counts.edit(pairs, tree, text, r.randrange(len(text) + 2), r.randrange(12), r.choice(["", " ", "new words", "\n", "."]))
            assert tree.tokens == len(pairs.encode(text))


def test_variants_of_one_text_group_as_in_brute_force(spark):
    """Variants of one text, and texts around one passage, on both sides of the limit."""
    r = random.Random(7)
    base, passage = [f"w{r.randrange(9999)}" for _ in range(90)], [f"p{i}" for i in range(60)]
    texts = {}
    for i in range(240):
        words = list(base)
        for _ in range(r.randrange(1, 9)):
            at = r.randrange(len(words))
            words[at : at + r.randrange(2)] = [f"e{r.randrange(60)}"] * r.randrange(2)
        texts[i] = words
    for i in range(240, 300):
        texts[i] = [f"q{r.randrange(9999)}" for _ in range(r.randrange(4, 25))] + passage
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert 20 < len(set(group.values())) < 280
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows + rows[:20], "doc_id long, text string")).collect()
    assert {f["doc_id"]: f["component_id"] for f in found} == group and len(found) == 320


def test_near_duplicates_share_a_group(docs):
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(50, 50, True), (51, 50, False), (52, 50, False), (53, 50, False), (60, 60, True), (61, 61, True), (62, 62, True), (20, 20, True)} <= found


def test_known_secrets_keep_their_places():
    text = 'é password = "abc123def" AKIA' + "A1B2" * 4 + " " + "0a" * 12 + " token: abc"
    assert secrets.written(secrets.known_spans(text)) == "assign:2:23,access:25:45,hex:46:70"
    assert secrets.known_spans("") == []


def test_secrets_of_odd_rows(docs):
    assert secrets.find_secrets(docs).where("n_assign + n_access + n_hex = 0").count() == docs.count()


def test_licence_phrases_and_notices(spark):
    rows = [(1, "Used UNDER the MIT-license; under the mit license"), (2, "This work is licensed under the GNU General Public License, version 3."), (3, None), (4, "the license")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (2, 1, 5, "mit")
    assert (found[2]["n_base"], found[2]["labels"], found[2]["score"]) == (0, "gpl", 1.0)
    assert (found[3]["n_words"], found[3]["first_word"], found[3]["labels"]) == (0, None, "")


@pytest.mark.parametrize(
    "text, label",
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "cc-by-nc-sa"),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lgpl"),
        ("you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "agpl"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
        ("Licensed under the Apache License, Version 1.1", "apache-1.1"),
        ("Licensed under the Apache License, Version 2.0", "apache-2"),
        ("Licensed under the Apache License, Version 1.0", ""),
        (licenses._BSD_CONDITIONS, "bsd"),
        (licenses.NOTICES[2][2].replace("free of charge, ", ""), "mit"),
        ("the terms of the license as published in the following conditions", ""),
    ],
)
def test_relatives_of_a_licence_are_told_apart(text, label):
    automaton = licenses.known_notices()
    for around in ("", "some words before and after "):
        shares = automaton.scan([w.encode() for w in licenses.folded(around + text + " " + around)])[1]
        assert ",".join(sorted(k for k, share in shares.items() if share >= licenses.LEAST_SHARE)) == label


def test_two_notices_in_one_text_give_two_labels():
    text = " ".join(next(t for k, _, t in licenses.NOTICES if k == label) + " and then other words" for label in ("gpl", "isc", "gpl"))
    assert set(licenses.known_notices().scan([w.encode() for w in licenses.folded(text)])[1]) == {"gpl", "isc"}


def test_runs_and_phrases_match_brute_force():
    r = random.Random(9)
    for _ in range(60):
        notices = [(str(k), "a", "a " + " ".join(r.choices("abcd", k=9))) for k in range(3)]
        phrases = {" ".join(r.choices("abcd", k=3)): str(k) for k in range(3)}
        automaton = licenses.NoticeAutomaton(notices, phrases)
        known = [f" {t} " for t in [*(n[2] for n in notices), *phrases]]
        words = r.choices("abcde", k=40)
        for i, _, length in automaton.runs([automaton.codes.get(w.encode(), 0) for w in words]):
            assert length == max(n for n in range(i + 2) if n == 0 or any(f" {' '.join(words[i + 1 - n : i + 1])} " in t for t in known))
        places = sorted((i, label) for i in range(40) for phrase, label in phrases.items() if words[i : i + 3] == phrase.split())
        assert sorted(automaton.scan([w.encode() for w in words])[0]) == places


def test_kept_count_trees_give_the_same_counts(docs):
    texts = docs.where("doc_id <> 50")
    edits = texts.selectExpr("doc_id", "text", "array(struct(7L as at, 4L as removed, 'new words' as inserted), struct(0L as at, 1L as removed, '' as inserted), null) as edits")
    kept = token_counts.count_tokens(texts)
    anew = {tuple(r) for r in token_counts.recount_tokens(edits).collect()}
    again = edits.where("doc_id is not null").join(kept.drop("n_tokens"), "doc_id")
    assert {tuple(r) for r in token_counts.recount_tokens(again).collect()} == {r for r in anew if r[0] is not None}
    assert {r["doc_id"]: r["n_tokens"] for r in kept.collect()} == {r[0]: r[1] for r in anew}


def test_texts_without_letters_have_no_language(docs):
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs).collect()}
    assert [found[k] for k in (60, 61, 62, 63)] == ["und"] * 4 and found[20] == "en"


def test_texts_without_letters_go_without_labels_too(spark):
    table = spark.createDataFrame([(1, "12 34", None), (2, "река", None), (3, None, None), (4, "a", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in language.keep_known_languages(table).collect()) == [2, 4]


def test_toxic_words_are_found_with_characters_inserted(spark):
    rows = [(i, prose(i, 30) + (" you gromblat" if i % 2 else ""), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert (model.score(["a gromblat here", "a grom.blat here", "quiet river", ""]) >= 0.5).tolist() == [True, True, False, False]


@pytest.mark.parametrize(
    "words, between, bad",
    [
        ("река камень облако лампа окно сад бумага серебро тихий утро письмо мост", " ", "громблат"),
        ("ποτάμι πέτρα σύννεφο λάμπα παράθυρο κήπος χαρτί ασήμι ήσυχο πρωί γράμμα γέφυρα", " ", "γρομπλάτ"),
        ("نهر حجر سحابة مصباح نافذة حديقة ورقة فضة هادئ صباح رسالة جسر", " ", "غرومبلات"),
        ("河流 石头 云彩 灯光 窗户 花园 纸张 白银 安静 早晨 书信 桥梁", "", "骉猋"),
        ("แม่น้ำ ก้อนหิน ก้อนเมฆ โคมไฟ หน้าต่าง สวนดอกไม้ กระดาษ เงียบสงบ จดหมาย สะพาน", "", "กรอมบลัต"),
    ],
)
def test_toxic_words_are_found_in_any_script(words, between, bad):
    """The toxic words are invented."""
    r = random.Random(6)
    texts = [[r.choice(words.split()) for _ in range(30)] for _ in range(300)]
    toxic = [toxicity.words_of(between.join([*t[:9], bad, *t[9:]])) for t in texts[::2]]
    model = toxicity.ToxicityModel(toxic, [toxicity.words_of(between.join(t)) for t in texts[1::2]])
    new = [r.choice(words.split()) for _ in range(12)]
    assert (model.score([between.join([*new[:5], bad, *new[5:]]), between.join(new), "quiet river"]) >= 0.5).tolist() == [True, False, False]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for found in (packing.pack_documents(none), byte_pairs.round_trips(none), near_duplicates.near_duplicates(none), secrets.find_secrets(none), licenses.scan_licenses(none), language.predict_language(none), toxicity.score_toxicity(none, labels)):
        assert found.count() == 0


def test_every_language_with_examples_is_learned(spark):
    r = random.Random(12)
    rows = []
    for k in range(105):
        letters = r.sample("abcdefghijklmnopqrstuvwxyz", 6)
        own = ["".join(r.choices(letters, k=r.randrange(3, 8))) for _ in range(30)]
        rows += [(100 * k + i, " ".join(r.choices(own, k=60)), f"l{k:03d}") for i in range(14)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict_language(table).where("held_out").collect()
    true = {i: lang for i, _, lang in rows}
    assert {r["lang_pred"] for r in found} == {true[r["doc_id"]] for r in found}
    assert sum(r["lang_pred"] == true[r["doc_id"]] for r in found) > 0.95 * len(found)


def test_letter_noise_is_in_no_language(spark):
    r = random.Random(3)
    own = {lang: ["".join(r.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("one", "aeiourstln"), ("two", "aeioukpmvz"))}
    rows = [(i, " ".join(r.choices(own[lang], k=r.choice([5, 200]))), lang) for i in range(200) for lang in [("one", "two")[i % 2]]]
    noise = [(900 + i, "".join(r.choices("abcdefghijklmnopqrstuvwxyz  ", k=1500)), None) for i in range(20)]
    table = spark.createDataFrame([*rows, *noise, (990, None, "one"), (991, "12 34", "one")], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in language.keep_known_languages(table).collect()}
    assert kept == {i for i, _, _ in rows}


def test_few_secrets_are_enough_to_find_unknown_formats(spark):
    """All keys and passwords here are made up for the test."""
    r = random.Random(6)

    def key(size: int) -> str:
        return "".join(r.choices(string.ascii_letters + string.digits, k=size))

    rows = [(i, prose(i, 60) + f" build-{i}-of-2000-daily.txt " + prose(i + 1, 20)) for i in range(300)]
    rows += [(1000 + i, prose(i, 30) + f" password = {key(20)} " + prose(i, 9)) for i in range(3)]
    rows += [(2000 + i, prose(i, 30) + f" {key(30)} " + prose(i, 9)) for i in range(20)]
    rows += [(3000 + i, prose(i, 30) + f" summary_garden_{2000 + i}_final.pdf " + prose(i, 9)) for i in range(20)]
    found = {x["doc_id"]: x["spans"] for x in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum("learned" in found[2000 + i] for i in range(20)) >= 18
    assert sum("learned" in found[3000 + i] for i in range(20)) <= 1
    assert sum("learned" in found[i] for i in range(300)) <= 3


def test_secrets_are_learned_from_all_candidates_of_all_documents(spark, monkeypatch):
    """All file names and passwords here are made up for the test."""
    monkeypatch.setattr(secrets, "BLOCK", 300)
    monkeypatch.setattr(secrets, "FEW", 3)
    rows = [(i, " ".join(f"report-{i}-part-{k}-of-the-year" for k in range(40))) for i in range(30)]
    rows += [(100 + i, f"password = made{i}up{i}word") for i in range(3)]
    blocks = secrets.example_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(blocks) == 5
    width = secrets.BEFORE + secrets.INSIDE + secrets.AFTER
    inside = {b["windows"][i + secrets.BEFORE : i + width - secrets.AFTER].strip(b"\0") for b in blocks for i in range(0, len(b["windows"]), width)}
    assert inside >= {f"report-{i}-part-{k}-of-the-year".encode() for i in range(30) for k in range(40)}
    assert all(sum(b["secret"]) == 3 for b in blocks)


def test_few_labels_tell_toxic_texts_apart():
    clean = [toxicity.words_of(prose(i, 40)) for i in range(40)]
    toxic = [toxicity.words_of(prose(100 + i, 40) + " you worthless idiot") for i in range(5)]
    model = toxicity.ToxicityModel(toxic, clean)
    scores = model.score([prose(7, 30), prose(8, 30) + " what an id-iot"])
    assert scores[0] < 0.5 <= scores[1]


def test_remembered_tokens_are_let_go_when_other_work_begins():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a stone lamp", None]})
    path = tokenizer_file("word_bpe_49k.json")
    list(packing.pack_partition(iter([batch]), path, 4096, 2, 0))
    kept = weakref.ref(packing.run_ids(path))
    list(packing.pack_partition(iter([batch]), path, 4096, 2, 0))
    assert kept() is packing.run_ids(path) and "stone" in kept().runs
    assert [b.num_rows for b in blocks(iter([batch]), using=packing.run_ids)] == [2] and kept() is not None
    assert [b.num_rows for b in blocks(iter([batch]))] == [2]
    gc.collect()
    assert kept() is None
