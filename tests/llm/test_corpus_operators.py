"""Corpus operators on small rows made up for the tests, compared with plain Python."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vintagestar.llm import bpe, decontamination, language, language_model, lines, linking
from vintagestar.llm import near_duplicates, pseudonyms, quality, sentence_spans, warc

DOC = "doc_id bigint, text string, lang string, source string, n_chars int, found string, quality string"


def _words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def _prose(seed, n):
    words = _words(seed, n)
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, odd ones, repeated rows, and columns whose names the operators use too."""
    base = _prose(1, 120)
    near = base.split(" ")
    near[60] = "changed"
    texts = [(1, base), (2, " ".join(near)), (3, base), (3, base), (4, _prose(2, 120)), (5, None), (6, ""), (7, "  \n "),
             (8, "one two"), (9, "one two"), (None, _prose(3, 60)), (10, _prose(4, 30_000))]
    return spark.createDataFrame([(i, t, "en", None, 0, "mine", "mine") for i, t in texts], DOC)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_search_finds_all_windows_and_short_items(spark, docs):
    long_item, text = " ".join(_prose(2, 120).upper().split(" ")[40:55]), _prose(2, 120)
    items = spark.createDataFrame([(1, long_item), (2, "One, TWO!"), (3, None), (4, "..."), (None, "one two")], "item_id bigint, text string")
    for block_chars in (1_000_000, 50):
        rows = decontamination.find_passages(docs, items, block_chars=block_chars).collect()
        assert len(rows) == docs.count()
        found = {r["doc_id"]: r["found"] for r in rows}
        assert found[4]["words"] == list(range(40, 55)) and found[4]["items"] == [1]
        assert found[8]["words"] == [0, 1] and found[8]["items"] == [2]
        assert found[4]["n_words"] == len(text.split()) and found[5]["n_words"] == 0
        assert all(not found[i]["words"] for i in (1, 2, 5, 6, 7, 10))
    kept = decontamination.drop_contaminated(docs, items)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 5, 6, 7, 10, None}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200)]
    found = {r["node"]: r["root"] for r in linking.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len({found[k] for k in range(41)}) == 1 and len({found[k] for k in range(100, 130)}) == 1
    assert found[0] != found[100] and 200 not in found


def test_members_that_differ_from_the_leader_are_still_compared(spark):
    buckets = spark.createDataFrame([(1, n) for n in range(30)], "bucket bigint, node bigint")
    roots = linking.classes(buckets, lambda pairs: pairs.where("a % 3 = b % 3")).collect()
    assert len(roots) == 30 and len({r["root"] for r in roots}) == 3


def test_similar_sets_share_a_rare_element(spark):
    rng = random.Random(9)
    common = list(range(40))
    sets = {k: set(common) | {rng.randrange(100, 10**6) for _ in range(40)} for k in range(40)}
    for k in range(40, 80):
        changed = rng.sample(sorted(sets[k - 40]), rng.randrange(12))
        sets[k] = sets[k - 40] - set(changed) | {10**6 + 100 * k + n for n in range(len(changed) // 2)}
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()] + [(99, [])], "node bigint, units array<int>")
    held = {}
    for row in linking.rare_elements(rows, 0.8).collect():
        held.setdefault(row["bucket"], set()).add(row["node"])
    met = {(a, b) for nodes in held.values() for a in nodes for b in nodes if a < b}
    alike = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert alike and alike <= met and len(met) <= 40


def test_near_duplicates_keep_one_of_each_group(docs, nothing):
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    groups = {r["doc_id"]: (r["group_id"], r["group_size"]) for r in rows}
    assert groups[1] == groups[2] == groups[3] == (1, 4) and groups[8] == groups[9] == (8, 2)
    assert all(groups[i] == (i, 1) for i in (4, 5, 6, 7, 10))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10]
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_near_duplicates_with_repeated_or_missing_ids(spark):
    texts = [_prose(k, 80) for k in range(30, 34)]
    near = [f"{t} end" for t in texts]
    rows = [(1, texts[0]), (2, near[0]), (2, texts[1]), (None, near[1]), (None, texts[2]), (None, near[2]), (3, texts[3]), (3, near[3])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    kept = [(r["doc_id"], r["text"].removesuffix(" end")) for r in kept]
    assert len(kept) == 4 and set(kept) == {(1, texts[0]), (2, texts[1]), (None, texts[2]), (3, texts[3])}


def test_encoding_equals_the_tokenizers_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe.read_vocabulary(path)
    odd = ["Don't STOP<|endoftext|>now", "ΑΣ ΣΑΣ İ é ½ 12345", "a\x1cb\x85c　d", "🙂🙂 ​ x", "aaaa" * 50]
    texts = spark.createDataFrame([(k, t) for k, t in enumerate(odd)], "doc_id bigint, text string").union(docs.select("doc_id", "text"))
    for row in bpe.add_decoded_text(bpe.add_token_ids(texts, encoder), encoder).collect():
        expected = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == expected
        assert row["decoded"] == library.decode(expected, skip_special_tokens=False)


def test_one_pass_encodes_and_decodes_as_two_do(spark, docs):
    encoder = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    both = bpe.add_tokens_and_text(docs, encoder)
    apart = bpe.add_decoded_text(bpe.add_token_ids(docs, encoder), encoder)
    assert both.columns == apart.columns and sorted(map(repr, both.collect())) == sorted(map(repr, apart.collect()))


def test_long_words_are_not_remembered():
    encoder = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = encoder.encode("abcde" * 100_000)
    assert encoder.decode(ids).replace(" ", "").removesuffix(bpe.WORD_END) == "abcde" * 100_000
    assert not encoder._words and not encoder._runs


def test_last_stage_encodes_and_decodes(spark):
    docs = spark.createDataFrame([(1, "two words"), (2, None)], "doc_id bigint, text string")
    _, encoding = corpus_pipeline.STAGES[-1]
    rows = {r["doc_id"]: r for r in encoding(spark, docs, "").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert rows[1]["decoded"] == library.decode(rows[1]["token_ids"], skip_special_tokens=False) and rows[1]["token_ids"]
    assert rows[2]["decoded"] == ""


def test_repeated_lines_and_passages_stay_once(spark, nothing):
    line, other = _prose(11, 30), _prose(12, 30)
    near = line.replace(line.split(" ")[15], "zz", 1)
    rows = [(1, f"{line}\nshort\n{other}"), (2, f"first\n{near}\nshort"), (3, None), (4, ""), (5, other), (6, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    cut = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert cut == {1: (rows[0][1], 0), 2: ("first", 2), 3: (None, 0), 4: ("", 0), 5: ("", 1), 6: ("x", 0)}
    passage = _prose(13, 54)
    rows = [(1, f"A start. {passage} An end."), (2, f"Own words here. {passage} Another end."), (3, None), (4, "One. Two.")]
    cut = sentence_spans.drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts == {1: rows[0][1], 2: "Own words here. Another end.", 3: None, 4: "One. Two."}
    assert lines.drop_repeated_lines(nothing).count() == sentence_spans.drop_repeated_passages(nothing).count() == 0


def test_short_lines_repeat_equal_ones_only(spark):
    rows = [(1, "Menu\n\n- 1 -\nChapter 11\n\u00a0"), (2, " Menu\t\n\nChapter 12\n- 1 -\n\u00a0\nown"), (3, "Menu")]
    cut = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = {r["doc_id"]: (r["text"], r["n_lines_removed"]) for r in cut.collect()}
    assert texts == {1: (rows[0][1], 0), 2: ("\nChapter 12\n\u00a0\nown", 2), 3: ("", 1)}


def test_long_lines_without_blanks_are_compared_as_a_whole(spark):
    rng = random.Random(21)
    signs = ["".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(100)) for _ in range(20)]
    changed = [s[: 3 + k % 4] + "x" + s[4 + k % 4 :] for k, s in enumerate(signs)]
    docs = spark.createDataFrame(list(enumerate(signs + changed)), "doc_id bigint, text string")
    assert {r["doc_id"] for r in lines.repeated_lines(docs).collect()} == set(range(20, 40))


def test_quality_rules_keep_good_and_reject_junk(spark, docs, nothing):
    good = [(k, _prose(k, 80), "en", "s") for k in range(300)]
    junk = [(1000 + k, " ".join(w + "###" for w in _words(k, 80)), "en", "s") for k in range(60)]
    junk += [(2000, "same words again and " * 20, "en", "s"), (2001, None, None, None), (2002, "", "en", "new")]
    rows = spark.createDataFrame(good + junk, "doc_id bigint, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.drop_low_quality(rows).collect()} == set(range(300))
    assert quality.drop_low_quality(docs).columns == docs.columns or "quality" not in quality.drop_low_quality(docs).columns
    assert quality.drop_low_quality(nothing).count() == 0


def test_limit_of_repeated_lines_follows_the_group(spark):
    def song(seed, n_same):
        verses = [_prose(1000 * seed + k, 12) for k in range(12)]
        return "\n".join(v if k > n_same else f"{v}\n{_prose(seed, 3)}" for k, v in enumerate(verses))

    rows = [(k, song(k + 1, 0), "en", "plain") for k in range(120)] + [(500, song(500, 10), "en", "plain")]
    rows += [(1000 + k, song(k + 1, k % 11), "en", "songs") for k in range(121)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"))
    judged = quality.judge(measured, quality.thresholds(measured)).where("not kept").collect()
    assert [(r["doc_id"], r["broken"]) for r in judged] == [(500, ["repeated_lines"])]


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data; the first card number passes its check, the second does not.
    private = "Pay 4539578763621486, not 4539578763621487; call +1 (499) 555-6503 or a.b9@mail.example.com from 10.20.30.40 on 2024-02-29."
    rows = spark.createDataFrame([(1, private), (2, "card 4539-5787-6362-1486"), (3, None), (4, "Version 2.0")], "doc_id bigint, text string")
    out = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(rows, "key").collect()}
    card = out[1][0].split(" ")[1].strip(",")
    assert out[1][1] == 5 and "4539578763621487" in out[1][0] and card != "4539578763621486"
    assert out[2][0].replace("-", "") == f"card {card}" and out[3] == (None, 0) and out[4] == ("Version 2.0", 0)
    for value in ("555-6503", "a.b9@", "10.20.30.40", "2024-02-29"):
        assert value not in out[1][0]
    small = spark.range(100).selectExpr("cast(lpad(id, 2, '0') as string) n")
    assert small.select(pseudonyms.permuted(small["n"], 10, "key", "test")).distinct().count() == 100


def test_languages_by_text_and_by_other_evidence(spark):
    texts = {"xx": [_prose(k, 60) for k in range(20)], "yy": [_prose(k, 60).translate(str.maketrans("abcdefghij", "qrstuvwxyz")) for k in range(20)]}
    labelled = spark.createDataFrame([(t, lang) for lang, ts in texts.items() for t in ts] + [(None, "xx"), ("a", None)], "text string, lang string")
    model = language.learn_languages(labelled)
    page = '<html lang="{0}"><style>p</style><body>{1}</body></html>'
    rows = [(k, f"http://a.example.{lang}/", page.format(lang, t)) for lang, ts in texts.items() for k, t in enumerate(ts)]
    rows += [(100, "http://a.example.yy/p", '<html lang="yy"><body></body></html>'), (101, None, None)]
    pages = language.page_evidence(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    found = language.identify(pages, model).collect()
    assert all(r["lang"] == r["declared"] for r in found if r["page_id"] < 101) and len(found) == len(rows)
    assert {r["lang"] for r in language.identify(pages, {}).collect()} == {None}


def test_language_model_predicts_held_out_texts(spark, docs, nothing):
    phrases = [" ".join(_words(k, 3)) for k in range(30)]
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choices(phrases, k=40)), k % 10 == 0, k % 10 == 1) for k in range(200)] + [(None, None, True, False)]
    rows = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, tuning boolean")
    for block_bytes in (1_000_000, 20_000):
        scored = language_model.score_texts(rows, block_bytes).collect()
        assert len(scored) == 201 and all(r["train_tokens"] == 180 * 121 for r in scored)
        assert all(r["score"] > r["base_score"] * 0.6 for r in scored if r["doc_id"] is not None and r["held_out"])
        assert [r["n_tokens"] for r in scored if r["doc_id"] is None] == [1]
    empty = nothing.selectExpr("doc_id", "text", "true held_out", "false tuning")
    assert language_model.score_texts(empty).count() == 0


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "<p>same</p>"), (2, "http://b", "<p>same</p>"), (3, None, None), (4, "http://c", ""), (5, "u", "é\r\n\r\n" * 9000), (None, "n", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages))).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert found[5]["payload"].decode() == rows[4][2] and found[1]["payload_bytes"] == 11
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.archive_folder(pages))).count() == 0


def test_a_repeated_passage_goes_to_its_last_sentence(spark):
    rng = random.Random(4)

    def sentence(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(n)) + ". "

    passages = [[sentence(n) for n in sizes] for sizes in ((35, 40, 3), (20, 5, 3), (3, 30), (8, 8, 8, 8), (10, 5, 10), (1, 1, 1, 18))]
    for passage in passages:
        rows = [(k, sentence(12) + "".join(passage) + sentence(12).strip(), "mine") for k in range(2)]
        docs = spark.createDataFrame(rows, "doc_id int, text string, at string")
        cut = {r["doc_id"]: r for r in sentence_spans.drop_repeated_passages(docs).collect()}
        assert cut[0]["text"] == rows[0][1] and cut[1]["at"] == "mine"
        assert cut[1]["text"] == rows[1][1].replace("".join(passage), "")


def test_security_numbers_become_numbers_that_can_be_issued(spark):
    # Made-up numbers, all different.
    numbers = [f"{1 + k * 7 % 665:03d}-{k % 99 + 1:02d}-{k * 13 % 9999 + 1:04d}" for k in range(600)] + ["899-99-9999", "667-01-0001", "(212) 555-0147"]
    docs = spark.createDataFrame([(k, f"x {n} y", "mine", 1) for k, n in enumerate(numbers)], "doc_id int, text string, found string, hidden int")
    rows = pseudonyms.pseudonymise(docs, "key").collect()
    hidden = [r["text"][2:-2] for r in rows]
    assert len(set(hidden)) == len(numbers) and all(r["n_replaced"] == 1 and r["found"] == "mine" for r in rows)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", h) for h in hidden[:-1])


def test_a_text_has_the_same_trigrams_whatever_stands_beside_it():
    alone, _ = language.trigram_cells([b"ok"])
    cells, starts = language.trigram_cells([b"", b"ok", b"zebra"])
    assert list(cells[starts[1] : starts[2]]) == list(alone) and len(cells) == 1 + 3 + 6


def test_unclosed_markup_is_cut_in_linear_time(spark):
    pages = spark.createDataFrame([("", "word " + opening * 250_000) for opening in ("<!--", "<a ", "<script")], "url string, html string")
    started = time.monotonic()
    assert {r["text"].strip() for r in language.page_evidence(pages).collect()} == {"word"}
    assert time.monotonic() - started < 20
