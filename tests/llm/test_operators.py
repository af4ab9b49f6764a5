"""Text operators against brute force, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillgate.llm import (byte_bpe, decontamination, main_text, paragraph_dedup, quality_ledger, simhash, suffix_dedup, token_counts,
                          toxicity, url_rules)

SCHEMA = "doc_id bigint, text string, bucket string, node string, content string, of string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, runs of one letter, blanks, one long text, and a null."""
    rnd = random.Random(5)
    base = [prose(rnd, rnd.choice((3, 30, 80))) for _ in range(12)]
    out = [f"{rnd.choice(base)}\n{rnd.choice(base)}" for _ in range(60)] + [b.replace(b.split()[1], "zz", 1) for b in base]
    return list(enumerate([*out, "", " \n\t ", None, "a" * 700, "ab " * 200, "one", "one two", prose(rnd, 20_000), "x  y\n  z <|endoftext|>"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", "n", "c", "o") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_their_cache(spark, docs, texts, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}
    for _ in range(2):
        got = token_counts.count_tokens(docs.unionAll(docs.limit(3)), path, scratch).collect()
        assert len(got) == len(texts) + 3 and all((r.n_bytes, r.n_tokens) == want[r.doc_id] for r in got)
        # the second run finds every content stored and adds none
        assert token_counts.known_counts(spark, scratch).count() == len({t or "" for _, t in texts})
    assert token_counts.count_tokens(empty, path, scratch).count() == 0


def test_bpe_equals_tiktoken_and_round_trips(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = byte_bpe.ByteBPE(open(path, "rb").read())
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ids, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, path)
    for r in byte_bpe.decode_ids(encoded, path).collect():
        text = dict(texts)[r.doc_id] or ""
        assert list(memoryview(bytes(r.token_ids)).cast("I")) == exact.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_simhash_groups_equal_all_pairs(docs, texts, empty):
    marks = {}
    for i, t in texts:
        words = WORD.findall((t or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in marks}
    for _ in marks:
        root = {i: min(root[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4) for i in marks}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (marks[i], root[i]) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_strings_are_cut(docs, texts, empty):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                cut[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        want[i] = (len(data), sum(cut), len(re.findall(b"\1+", bytes(cut))), bytes(c for c, x in zip(data, cut) if not x))
    for rows in (docs, docs.unionAll(docs.limit(5))):
        got = suffix_dedup.remove_repeats(rows, 100).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want and len(got) == len(want)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_quality_measurements(docs, texts, empty):
    got = {r.doc_id: r for r in quality_ledger.apply_policy(quality_ledger.measure(docs), "base").collect()}
    for i, t in texts:
        words = WORD.findall(t or "")
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        again = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert r.kept == (len(words) >= 50 and 100 * len(again) <= 50 * len(words))
    rules = {r.rule: r for r in quality_ledger.ablation(quality_ledger.measure(docs), "base").collect()}
    assert rules["few_words"].failed == sum(r.n_words < 50 for r in got.values())
    assert quality_ledger.measure(empty).count() == 0


def test_repeated_paragraphs(spark, empty):
    rnd = random.Random(9)
    one, two, other = (prose(rnd, 60) for _ in range(3))
    near = one.split()
    near[5] = "changed"
    rows = [(1, f"{one}\nshort line"), (2, f"{other}\n{' '.join(near)}\nshort line"), (3, two), (4, two.replace('a', 'A') + '\n' + two), (5, None), (None, one)]
    got = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in got.select("doc_id", "paragraph", "kept_doc_id", "kept_paragraph").collect()} == {(2, 1, 1, 0), (4, 0, 3, 0), (4, 1, 3, 0)}
    assert paragraph_dedup.repeated_paragraphs(empty).count() == 0


def test_short_paragraphs_are_judged(spark):
    rows = [(1, "All rights are reserved here\nfour words are few"), (2, "four words are few\nall  rights are reserved here"), (3, "All rights are reserved now")]
    got = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [tuple(r) for r in got.collect()] == [(2, 1, 5, 1, 0)]


def test_passages_inside_other_paragraphs(spark, empty):
    rnd = random.Random(4)
    for shift in range(3):
        run = prose(rnd, 50).split()
        rows = [(1, f"{prose(rnd, 70 + shift)} {' '.join(run)} {prose(rnd, 90)}"), (2, f"{prose(rnd, 40)} {' '.join(run[:20])}\n{' '.join(run[20:])} {prose(rnd, 80)}"),
                (3, prose(rnd, 200)), (4, None), (None, " ".join(run))]
        got = paragraph_dedup.repeated_passages(spark.createDataFrame(rows + rows[2:3], "doc_id bigint, text string")).collect()
        assert got and all((r.doc_id, r.kept_doc_id) == (2, 1) and r.first_word - 40 == r.kept_first_word - 70 - shift for r in got)
    assert paragraph_dedup.repeated_passages(empty).count() == 0


def test_passages_are_chosen_by_least_hash_in_reach():
    reach = paragraph_dedup.RUN - paragraph_dedup.PASSAGE + 1
    for n in (0, reach - 1, reach, 300):
        hashes = np.random.default_rng(n).integers(0, 40, n, dtype=np.uint64)  # few values, so that many are equal
        wanted = sorted({i + int(hashes[i:i + reach].argmin()) for i in range(n - reach + 1)})
        assert paragraph_dedup.chosen_passages(hashes).tolist() == wanted
    assert len(paragraph_dedup.passage_hashes(["w"] * 60)) == 36


def test_paragraphs_signed_together_are_signed_as_alone():
    texts = [f"word {i} of a line {i % 7} that {i % 3} goes on" for i in range(paragraph_dedup.BLOCK + 5)]
    together = paragraph_dedup.band_hashes(texts)
    assert together.shape == (len(texts), paragraph_dedup.BANDS)
    assert all((together[i] == paragraph_dedup.band_hashes([texts[i]])[0]).all() for i in (0, 1, 999, 1000, 1004))


def test_leaks_with_changed_values(spark, empty):
    items = spark.createDataFrame([(1, "A train with Maria covers 120 km in 2 hours and then 120 km more while Maria sleeps, how fast is it?"), (2, "too short"), (3, None),
                                   (4, "the scores were 9 and 9 or 9 and 9 or 9 and 9 or 9 and 9 at last")],
                                  "item_id int, text string")
    same = "Before it. A train with Maria covers 120 km in 2 hours and then 120 km more while Maria sleeps, how fast is it? After it."
    other = same.replace("120", "90").replace("Maria", "Peter")
    mixed = same.replace("120", "90", 1)
    scores = "the scores were 1 and 2 or 3 and 4 or 5 and 6 or 7 and 8 at last"
    rows = spark.createDataFrame([(1, same), (2, other), (3, mixed), (4, "A train is late."), (5, None), (6, ""), (7, scores)], "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(rows, items).collect()}
    assert got == {(1, 1): False, (2, 1): True, (3, 1): True}
    assert decontamination.find_leaks(empty, items).count() == 0 and decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_leaks_with_changed_names_at_sentence_starts(spark):
    text = "Tom has 5 apples. Tom gives 2 to Ann. How many apples does Tom have left?"
    rows = [(1, text.replace("Tom", "Sam")), (2, text), (3, "Sam has 5 apples. He gives them to Ann.")]
    docs, items = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(1, text)], "item_id int, text string")
    got = {r.doc_id: (r.n_found, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {1: (12, True), 2: (12, False)}


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><header>Site</header><ul class="menu"><li><a href=/>Home</a></ul>
      <div class="post"><h1>On &amp; on</h1><p>First  line,<br>still <b>first</b>.<p>Second line, with words.</div>
      <div id="comments"><p>Nice, really nice, I liked all of it.</p></div><form>Mail <input></form><aside>Buy this, now.</aside><footer>(c)</footer>"""
    assert main_text.main_text(page) == "On & on\nFirst line, still first.\nSecond line, with words."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (None, "w", "<p>" * 300)], "page_id bigint, url string, html string")
    assert sorted(len(r.text) for r in main_text.extract_main_text(rows).collect()) == [0, 0, 0, 57]


def test_marked_wrappers_keep_the_article():
    story = "<h1>On and on</h1><p>First line, still first.</p><p>Second line, with words.</p>"
    want = "On and on\nFirst line, still first.\nSecond line, with words."
    beside = '<div class="sidebar"><p>Buy this, now.</p></div><div id="comments"><article class="comment"><p>Nice, really.</p></article></div>'
    for page in (f'<div class="content-sidebar-wrap"><main>{story}</main>{beside}</div>', f'<div class="site has-sidebar"><article>{story}</article>{beside}</div>',
                 f'<div class="share-page"><div>{story}</div>{beside}</div>'):
        assert main_text.main_text(f"<body>{page}</body>") == want
    thread = "".join(f"<p>Comment {i}, which is long, and longer than the story.</p>" for i in range(9))
    assert main_text.main_text(f'<article>{story}</article><div id="comments">{thread}</div>') == want


def test_short_lists_and_tables_of_the_article_are_kept():
    long = "<p>" + "This sentence is here to be long, as prose is. " * 7 + "</p>"
    items = "<ul><li>two cups of flour</li><li>salt</li><li><a href=/egg>an egg</a></li></ul><table><tr><td>Energy<td>90 kJ</table>"
    menu = "<div><ul><li><a href=/>Home</a></li><li><a href=/all>All pages</a></li></ul></div>"
    for page in (f"{menu}<article><h1>Cake</h1>{long * 3}{items}</article>", f"{menu}<div><h1>Cake</h1>{long * 3}{items}</div>",
                 f"{menu}<main><section>{long * 3}</section><section><h1>Cake</h1>{items}</section></main>"):
        lines = main_text.main_text(f"<html><body>{page}</body></html>").split("\n")
        assert len(lines) == 9 and {"Cake", "two cups of flour", "salt", "an egg", "Energy", "90 kJ"} < set(lines)


def test_url_verdicts(spark):
    cases = {"https://WWW.Example.org/es/x?q": ("example.org/es/", "block"), "http://example.org/en/12": ("example.org/en/1", "block"),
             "http://a.com/de/": ("com/de/", "block"), "http://a.com/DE/": (None, "allow"), "http://org": (None, "allow"), "http://xorg/": (None, "allow"),
             "http://free-bets.net/": ("bets", "block"), "http://alphabets.net/": (None, "allow"), "no address": (None, "allow"), None: (None, "allow")}
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(rows, url_rules.PLACES + url_rules.UNWANTED).collect()}
    assert got == dict(enumerate(cases.values()))


def test_host_words_of_advertising_adult_and_numbered_hosts(spark):
    cases = {"http://m.adult-x.net/a": "block", "http://ads-track.com/": "block", "http://casino24.com/": "block", "http://24casino.com/": "block",
             "http://roads.com/": "allow", "http://soundtrack.com/": "allow", "http://a.com/casino24": "allow", "http://b2b.org/x9/": "block",
             "http://b2b.org/x": "allow", "http://c.org/v12/": "block"}
    rules = (*url_rules.UNWANTED, url_rules.place_rule("b2b.org/x9", "block"), url_rules.place_rule("c.org/v1", "block"))
    rows = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(rows, rules).collect()} == dict(enumerate(cases.values()))


def test_toxicity_on_held_out_rows(spark, empty):
    rnd = random.Random(2)
    plain = lambda: prose(rnd, 40)
    rude = lambda: f"{plain()} {rnd.choice(('vilefoo', 'nastybar', 'n4stybar'))} {plain()}"
    rows = [(i, rude() if i % 4 == 0 else plain()) for i in range(400)]
    docs, labels = (spark.createDataFrame(x, s) for x, s in ((rows, "doc_id bigint, text string"), ([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")))
    model = toxicity.learn(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    calm = toxicity.learn(empty, labels)
    assert toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), calm).where(F.col("score") < 0.5).count() == 2


def test_long_pieces_merge_as_short_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coder = byte_bpe.ByteBPE(open(path, "rb").read())
    ids = next(coder.encode(["international" * 40]))
    assert coder.decode(ids) == b"international" * 40
    assert hashlib.sha256(coder.decode(next(coder.encode(["é" * 90])))).digest() == hashlib.sha256(("é" * 90).encode()).digest()
