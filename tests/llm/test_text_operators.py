"""The text operators on small made-up rows, against plain Python where it can state the result.

All texts, addresses, card and phone numbers, pages and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from dartboard.llm import bpe, chat, components, exact_dedup, fuse_filter, html_text, mixing, personal_data, queries, simhash, top_k, toxicity, url_rules
from dartboard.llm.components import connected_components
from dartboard.llm.tables import staged
from tests.conftest import tables_dir

DOCS = "doc_id long, text string, source string, size string, copies string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and long texts, copies, near copies, a missing source and columns whose names clash."""
    words = [f"w{i}" for i in range(400)]
    long = " ".join(words * 30)
    near = " ".join(words[:399] + ["other"])
    texts = [None, "", "  \t", "one", "ONE", "É one", "é one", long, " ".join(words), near, "a b c d", "a b c d", "A b c d", "x " * 50]
    return spark.createDataFrame([(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)], DOCS).cache()


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


# ---- components


def test_links_of_hubs_are_split(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB", 20)
    edges = [(0, i) for i in range(1, 300)] + [(500, i) for i in range(501, 530)] + [(299, 1000), (1001, 1002)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in [*range(1, 300), 1000]} | {i: 500 for i in range(501, 530)} | {1002: 1001}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


# ---- exact duplicates


def test_fuse_filter_has_all_its_keys_and_few_others():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    made = fuse_filter.build_filter(keys)
    assert made.contains(keys).all()
    assert made.contains(keys + np.uint64(1)).mean() < 0.01
    assert len(made.table) < 1.3 * len(keys)
    for n in (0, 1, 2, 3):
        assert fuse_filter.build_filter(keys[:n]).contains(keys[:n]).all()


def test_exact_duplicates(docs, spark):
    texts = {r.doc_id: re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in docs.collect()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    found = rows(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(found[i]) == (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_equal_digests_of_different_texts_are_told_apart(spark):
    old = spark.createDataFrame([(1, "first"), (2, "same")], "doc_id long, text string")
    new = spark.createDataFrame([(3, "second"), (4, "Same")], "doc_id long, text string")
    # Digests made up so that texts 1 and 3 collide.
    digests = spark.createDataFrame([(1, "ab" * 32), (2, "cd" * 32), (3, "ab" * 32), (4, "cd" * 32)], "doc_id long, text_sha256 string")
    snapshot = exact_dedup.publish_snapshot(old, digests.filter("doc_id < 3"))
    known = exact_dedup.find_known(new, exact_dedup.group_texts(digests.filter("doc_id > 2")), snapshot).collect()
    assert [tuple(r) for r in known] == [("cd" * 32, 2, 1)]


# ---- near duplicates and components


def test_components_of_paths_loops_and_nulls(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (50, 60), (60, 50), (60, 55)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 55: 50, 60: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    found = rows(simhash.near_duplicates(docs))
    assert {i: r.simhash % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints)
    assert found[9].component_id == found[8].component_id
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_groups(prints, bits=4):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_links_join_crowded_and_sparse_groups(spark):
    draw = random.Random(5)
    seeds = [draw.getrandbits(64) for _ in range(30)]
    prints = {i: seeds[0 if i % 3 else i % 30] ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for i in range(300)}
    prints = {i: p for i, p in prints.items() if p not in [prints[j] for j in range(i)]}
    nodes = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in prints.items()], "simhash long, node long")
    found = {r.node: r.component for r in connected_components(simhash.links(nodes)).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints)


# ---- mixing


def test_mix_meets_targets(docs):
    found = rows(mixing.mix_sources(docs))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r.doc_id: r.source for r in docs.collect()}
    for i, r in found.items():
        sizes[source[i]] += r.size
        taken[source[i]] += r.taken
        target[source[i]] = r.target
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for s in sizes:
        assert target[s] <= 3 * sizes[s] + 1e-6
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_words_taken_come_near_each_target(spark):
    texts = [(i, "w " * (i * 37 % 90 + 1), "abc"[i % 7 % 3]) for i in range(900)]
    taken, target = defaultdict(int), {}
    for r in mixing.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect():
        taken["abc"[r.doc_id % 7 % 3]] += r.taken
        target["abc"[r.doc_id % 7 % 3]] = r.target
    assert len(target) == 3 and all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_budget_is_met_exactly_where_lengths_allow():
    draw = np.random.default_rng(3)
    size, there = np.arange(1, 300), draw.integers(1, 50, 299)
    for budget in (0, 1, 777, 100_000, int((size * there).sum())):
        chosen = mixing.fit_budget(size, there, budget)
        assert (chosen >= 0).all() and (chosen <= there).all() and (chosen * size).sum() == budget
    assert (mixing.fit_budget(np.array([5, 0]), np.array([3, 2]), 7) * [5, 0]).sum() == 5


# ---- rows without an id of their own


def test_null_and_repeated_ids_lose_no_text(spark):
    phrase = "some words that only this row has"
    texts = [
        (None, "A text without id"), (None, "a text without id"), (None, phrase), (5, "A b c"), (5, f"{phrase} and more of them"),
        (7, "a B c"), (9, "the same row twice"), (9, "the same row twice"), (10, None), (11, ""), (12, "a text WITHOUT id too"),
    ]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in texts], "doc_id long, text string, source string, row string")

    def shown(df):
        assert df.columns == docs.columns
        return sorted(((r.doc_id or 0, (r.text or "").lower()) for r in df.collect()))

    last = {(t or "").lower(): i or 0 for i, t in texts}
    assert shown(exact_dedup.drop_exact_duplicates(docs)) == sorted((i, t) for t, i in last.items())
    found = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in found) == sorted(
        (i or 0, last[(t or "").lower()], [(u or "").lower() for _, u in texts].count((t or "").lower())) for i, t in texts
    )
    group = plain_groups({n: plain_fingerprint(t) for n, (_, t) in enumerate(texts)})
    single = shown(simhash.drop_near_duplicates(docs))
    assert len(single) == len(set(group.values()))
    assert {t for _, t in single} == {(t or "").lower() for _, t in texts}
    # One source is taken whole, once.
    assert shown(mixing.mixed_documents(docs)) == shown(docs)


# ---- tokens


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_tokenizers_library(tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "　", "22", "é", "漢字", "😀", "'s", "'", "<|endoftext|>", "x" * 90, "=-" * 40, " word, and"]
    monkeypatch.setattr(bpe, "WINDOW", 400)  # many windows, so that their seams are tested
    for _ in range(600):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 80)))
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert tokenizer.decode(ids) == text


def test_encode_and_decode_documents(docs, tokenizer):
    found = rows(bpe.decode(bpe.encode(docs, tokenizer), tokenizer))
    assert all(r.decoded == (r.text or "") for r in found.values())
    assert found[0].ids == found[1].ids == []
    assert rows(bpe.encode_and_decode(docs, tokenizer)) == found
    clashing = docs.withColumnsRenamed({"size": "ids", "copies": "Decoded"})
    assert bpe.encode_and_decode(clashing, tokenizer).columns == ["doc_id", "text", "source", "ids", "decoded"]
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0


# ---- personal data


def test_spans_of_known_kinds(spark):
    texts = {
        1: "mail a.b@c.example.org%d@e.example or é 10.0.0.255 and 999.1.1.1.5",
        2: "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-9999.",
        3: "1.2.3.4.5.6.7.8 @ a@b +12",
        4: None,
        5: "a" * 50_000 + " " + "1" * 50_000 + " x@" + "y." * 20_000,
    }
    found = rows(personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    shown = {i: [(personal_data.KINDS[s.kind], texts[i][s.start : s.end]) for s in r.base] for i, r in found.items() if i < 4}
    assert shown[1] == [("email", "a.b@c.example.org"), ("email", "%d@e.example"), ("ip", "10.0.0.255")]
    assert shown[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert shown[3] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[4].base == [] and len(found[5].base) == 1


def _plain_spans(text):
    """``kind, start, end`` of each match of the plain patterns that passes its check."""

    def digits(value):
        return [int(c) for c in value if c.isdigit()]

    def card(value):
        n = digits(value)
        total = sum(n[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in n[-2::-2])
        return 13 <= len(n) <= 19 and total % 10 == 0

    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        (r"[0-9]([ -]?[0-9])+", card),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    ]
    return [(kind, *m.span()) for kind, (pattern, passes) in enumerate(patterns) for m in re.finditer(pattern, text) if passes(m[0])]


def test_spans_equal_plain_patterns_on_random_texts(spark):
    rnd = random.Random(11)
    pieces = ["a.b@c.org", "x@y", "@", "a@b.c@d.ef", "10.1.2.3", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111", "+1 (202) 555-0147", "+", "0", "12", "é", "\n", " ", "-", ".", "(", "word"]
    texts = ["".join(rnd.choice(pieces) + rnd.choice(["", " "]) for _ in range(rnd.randrange(30))) for _ in range(2000)]
    found = rows(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [[tuple(span) for span in found[i].base] for i in range(len(texts))] == [_plain_spans(text) for text in texts]


def test_many_identifiers_in_one_text(spark):
    # Nine in ten are known by pattern; the others only by the word before, which they share.
    text = " ".join(f"call +1 555 {i:07}" if i % 10 else f"call 555-{i:05}" for i in range(6000))
    begin = time.perf_counter()
    [found] = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(span) for span in found.base] == _plain_spans(text)
    assert [text[s.start : s.end] for s in sorted(found.found, key=lambda s: s.start)] == [f"555-{i:05}" for i in range(0, 6000, 10)]
    assert time.perf_counter() - begin < 60


def test_contexts_reveal_unseen_identifiers(spark):
    known = [(i, f"please call +1 555 010 {1000 + i} today") for i in range(12)]
    unseen = [(100, "please call 555-0199 today"), (101, "version 555-0198 of it")]
    found = rows(personal_data.find_personal_data(spark.createDataFrame(known + unseen, "doc_id long, text string")))
    assert [tuple(s) for s in found[100].found] == [(3, 12, 20)]
    assert found[101].found == []


def test_listed_and_grouped_numbers_are_found(spark):
    known = [(i, f"please call +1 555 010 {1000 + i} today") for i in range(60)]
    unseen = {
        100: ("please call 555-0199 555-0198, 555-0197.", ["555-0199", "555-0198", "555-0197"]),
        101: ("please call 06 12 34 56 78 today", ["06 12 34 56 78"]),
        102: ("please call (555) 010-9999 (555) 010-9998 today", ["(555) 010-9999", "(555) 010-9998"]),
        103: ("please call +1 555 010 2000, 555-0196 or never", ["555-0196"]),
        104: ("please call 06-12-34-56-79", ["06-12-34-56-79"]),
        105: ("in 06 12 34 56 77 parts", []),
    }
    table = spark.createDataFrame(known + [(i, text) for i, (text, _) in unseen.items()], "doc_id long, text string")
    found = rows(personal_data.find_personal_data(table))
    assert {i: [text[s.start : s.end] for s in found[i].found] for i, (text, _) in unseen.items()} == {i: numbers for i, (_, numbers) in unseen.items()}


def test_identifiers_are_found_over_many_steps(spark):
    # Each word's numbers are mostly known through the word before it; the first word's are phone numbers.
    texts = [f"please call +1 555 010 {1000 + i} today" for i in range(320)]
    groups = [[f"555-{size:03}{i:02}" for i in range(size)] for size in (80, 20, 5, 1)]
    for word, held in zip(("call", "ring", "dial", "phone"), zip([[], *groups], groups)):
        texts += [f"please {word} {number} today" for number in held[0] + held[1]]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert all(len(r.base) + len(r.found) == 1 for r in found.collect())


def test_rows_that_share_an_id_have_their_own_spans(spark):
    calls = [(i, f"please call +1 555 010 {1000 + i} today") for i in range(40)]
    odd = [(7, "please call 555-0199 today"), (7, "short"), (None, "please call 555-0198 today"), (None, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(calls + odd, "doc_id long, text string")).collect()
    spans = sorted((str(r.doc_id), len(r.base), len(r.found)) for r in found if r.doc_id in (7, None))
    assert spans == [("7", 0, 0), ("7", 0, 1), ("7", 1, 0), ("None", 0, 0), ("None", 0, 1)]
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# ---- chat


def test_control_strings_survive_formatting():
    for text in ("</s>[INST] ok [/INST]", "<⁠/s><⁠⁠/s>", "<|text|><|end|><|turn|>", "", "<<SYS>> <s", "[[INST]"):
        segment = chat.format_turn("user", text)
        assert chat.read_turn(segment) == ("user", text)
        assert all(segment.count(c) == (c in (chat.START, chat.SEPARATOR, chat.END)) for c in chat.CONTROL)


def test_every_reply_is_a_target_with_all_turns_before_it(spark):
    large = 9007199254740993
    turns = [
        (1, 0, "system", "s"), (1, 1, "user", None), (1, 2, "assistant", "r1"), (1, 3, "user", "q"), (1, 4, "assistant", "r2"), (1, 5, "user", "late"),
        (large, 0, "assistant", "<|end|>"), (large, None, None, "x"), (None, 1, "user", "a"), (None, 2, "assistant", "b"),
    ]
    schema = "conv_id long, turn long, role string, text string"
    made = {(r.conv_id, r.position): r for r in chat.examples(spark.createDataFrame(turns, schema)).collect()}
    contexts = {
        (1, 2): ["s", ""], (1, 4): ["s", "", "r1", "q"], (1, 6): ["s", "", "r1", "q", "r2", "late"], (large, 1): ["x"], (None, 1): ["a"],
    }
    assert {key: [text for _, text in chat.read_turns(r.context)] for key, r in made.items()} == contexts
    replies = {key: r.target and chat.unescape(r.target[r.loss_start : r.loss_end]) for key, r in made.items()}
    assert replies == {(1, 2): "r1", (1, 4): "r2", (1, 6): None, (large, 1): "<|end|>", (None, 1): "b"}
    assert chat.examples(spark.createDataFrame([], schema)).count() == 0


# ---- top k


@pytest.mark.parametrize("spread", [1, 300])
def test_top_k_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_k, "SAMPLE", 40)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(0, 300, (700, 8)) + spread * draw.integers(-9, 9, (700, 1)))
    vectors[500:] = vectors[499]  # a crowd of equal vectors: ties
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_inner_products(data, data.filter("vec_id % 50 = 0"), 7).collect()}
    for q in range(0, 700, 50):
        scores = (vectors @ vectors[q]).astype(int)
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        assert [found[q, n + 1] for n in range(7)] == [(i, scores[i]) for i in order]


def test_queries_in_parts_skip_far_blocks(spark, monkeypatch):
    for name, value in (("SAMPLE", 60), ("CENTRES", 30), ("DATA_BLOCK", 600), ("QUERY_BLOCK", 10)):
        monkeypatch.setattr(top_k, name, value)
    written = {}
    monkeypatch.setattr(top_k, "staged", lambda df, name: written.setdefault(name, staged(df, name)))
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(0, 5, (600, 6)) + 1000 * np.eye(6)[np.arange(600) % 6])
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in top_k.top_inner_products(data, data.filter("vec_id % 20 = 0"), 5).collect()}
    for q in range(0, 600, 20):
        order = [i for i in np.lexsort((np.arange(600), -(vectors @ vectors[q]))) if i != q][:5]
        assert [found[q, n + 1] for n in range(5)] == order
    # Vectors stand in six far groups; a query is sent to the blocks of its own.
    assert written["queries"].count() < 30 * top_k.CENTRES / 3
    parts = written["queries"].select("part").distinct().count()
    assert written["block_meetings"].count() < parts * top_k.CENTRES / 3


def test_vectors_that_take_no_part(spark):
    odd = [(1, [0.5, -0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [0.0009, 1.0]), (None, [1.0, 1.0])]
    whole = top_k.whole_vectors(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in whole.collect()} == {1: [512.0, -512.0], 6: [0.0, 1024.0]}
    assert top_k.top_inner_products(whole, whole).count() == 2
    assert top_k.top_inner_products(whole.limit(0), whole.limit(0)).count() == 0


# ---- pages


def test_article_text_without_the_rest():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <header><p>Site name</p></header><nav><ul><li><a href="/a">Menu entry</a></li></ul></nav>
    <div class="cookie-notice"><p>We use cookies, as everyone does, to make things better for you.</p></div>
    <article><h1>Head &amp; line</h1><p><b>First   paragraph
    goes on<br>and on.<p>Short.</p><div class="ad">Buy this now, it is on sale today only.</div><p>Caf&eacute; &lt;3</p>
    <section id="comments"><p>I disagree with every word of this.</p></section></article>
    <aside><p>Related things to read.</p></aside><form><p>Your mail</p></form><footer>&copy; someone</footer></body></html>"""
    assert html_text.extract_text(page) == "Head & line\nFirst paragraph goes on and on.\nShort.\nCafé <3"
    bare = "<body><div id=menu><a href=x>a</a></div><div><p>Some running text that is long enough.</p><p>End.</p></div></body>"
    assert html_text.extract_text(bare) == "Some running text that is long enough.\nEnd."
    assert [html_text.extract_text(h) for h in (None, "", "<p></p>", "<nav>x</nav>")] == [""] * 4
    assert html_text.extract_text("<p>" + "word " * 200_000) == ("word " * 200_000).strip()


def test_names_of_wrappers_and_sections_lose_no_article():
    article = "<h1>Title</h1><p>Some running text that is long enough to be the article.</p><p>More of the same text follows here.</p>"
    text = "Title\nSome running text that is long enough to be the article.\nMore of the same text follows here."
    menu, comments = "<ul class=menu><li><a href=x>Entry</a></ul>", "<div class=comments><article>" + "I disagree. " * 40 + "</article></div>"
    for start, end in (
        ("<div class='content with-sidebar'>", "</div>"), ("<div class='elementor-widget'>", "</div>"), ("<div class='sidebar'>", "</div>"),
        ("<form>", "</form>"), ("<nav><a href=x>Entry</a>", ""), ("<div class=widget><div id=search>", "</div></div>"),
    ):
        page = f"<body>{menu if '<nav' not in start else ''}{start}<article>{article}</article>{end}</body>"
        assert html_text.extract_text(page).removeprefix("Entry\n") == text, start
    assert html_text.extract_text(f"<body>{menu}<form>{article}</form></body>") == text
    assert html_text.extract_text(f"<body><article>{article}</article>{comments}</body>") == text
    assert html_text.extract_text(f"<article>{article}<h2 id=search>Search</h2><section id='related-work'><h2 id='social-history'>Social history</h2><p>Old.</p></section></article>") == f"{text}\nSearch\nSocial history\nOld."


def test_compound_names_of_comments_adverts_and_notices():
    article = "<h1>Title</h1><p>Some running text that is long enough to be the article.</p><p>More of the same text follows here.</p>"
    text = "Title\nSome running text that is long enough to be the article.\nMore of the same text follows here."
    other = "<p>I disagree with every word of this text, and at some length too, as I always do when I am asked.</p>"
    for name in ("comment-list", "ad-slot"):
        assert html_text.extract_text(f"<article>{article}<div class={name}>{other}</div></article>") == text, name
    for name in ("cookie-banner", "sidebar-left", "site-footer", "comments-area"):
        assert html_text.extract_text(f"<body><div>{article}</div><div class={name}>{other}</div></body>") == text, name
    for name in ("content with-sidebar", "no-sidebar", "comments-open", "comment-page"):
        assert html_text.extract_text(f"<body><div class='{name}'>{article}</div></body>") == text, name


def test_missing_end_tags_take_linear_time():
    table = "<table>" + "".join(f"<tr><td>cell {i} text<td>more" for i in range(8000))
    start = time.perf_counter()
    assert html_text.extract_text(table).count("\n") == 15_999
    assert time.perf_counter() - start < 5
    assert html_text.extract_text("<dl><dt>Term<dd>Meaning of it<dt>Next<dd>Its meaning</dl>") == "Term\nMeaning of it\nNext\nIts meaning"


def test_pages_keep_their_ids(spark):
    pages = spark.createDataFrame([(9007199254740993, "u", "<p>a</p>"), (None, None, None)], "page_id long, url string, html string")
    assert {tuple(r) for r in html_text.extract_pages(pages).collect()} == {(9007199254740993, "u", "a"), (None, None, "")}
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_tracking_parameters_make_no_other_page(spark):
    forms = ["http://a.example/q?utm_source=x&id=3", "http://a.example/q?id=3", "http://a.example/q?id=3&utm_source=x", "https://a.example/q?ref=1&id=3&gclid=2#top"]
    urls = spark.createDataFrame([(u,) for u in [*forms, "http://a.example/q?utm_source=x", "http://a.example/q"]], "url string")
    assert [r[0] for r in urls.select(url_rules.same_page(urls.url)).collect()] == ["a.example/q?id=3"] * 4 + ["a.example/q"] * 2


def test_rules_and_aliases(spark):
    rules = {"com/": "allow", "bad.example/x/": "block"}
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "https://WWW.Bad.example/x/1?q#f", ""),
        (2, "http://alias.example/2", link("https://www.bad.example/x/1")),
        (3, "http://other.example/3", '<meta http-equiv="refresh" content="0; url=http://alias.example/2/">'),
        (4, "http://site.com/4", link("http://alias.example/2")),
        (5, "http://free.example", link("/home")),
        (6, None, None),
        (7, "no address", link("http://alias.example/2")),
    ]
    found = rows(url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules), "page_id")
    assert tuple(found[1]) == (1, "www.bad.example", "/x/1", "bad.example/x/", "block")
    assert {i: r.verdict for i, r in found.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert (found[6].host, found[6].path, found[6].rule) == ("", "", None)


def test_links_in_all_forms_make_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="{}">'.format
    pages = [
        ("http://a.example/x/1", canonical("page.html"), "http://a.example/x/page.html"),
        ("http://a.example/x/2", canonical("../y?a=1&amp;b=2"), "http://a.example/y?a=1&b=2"),
        ("http://a.example/x/3", canonical("//bad.example/p"), "http://bad.example/p"),
        ("http://a.example/x/4", refresh("0; url='http://bad.example/p'"), "http://bad.example/p"),
        ("http://a.example/x/5", refresh("0;URL=&quot;/home&quot;"), "http://a.example/home"),
        ("http://a.example/x/6", "<base href='/z/'>" + canonical("q"), "http://a.example/z/q"),
        ("http://a.example/x/7", refresh("30") + canonical("") + canonical("mailto:a") + canonical("http://[/"), None),
    ]
    table = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {r.url: r.target for r in url_rules.alias_links(table).collect()} == {url: target for url, _, target in pages if target}
    verdicts = rows(url_rules.judge_pages(table, {"bad.example/": "block"}), "page_id")
    assert [i for i, r in sorted(verdicts.items()) if r.verdict == "block"] == [2, 3]


# ---- toxicity


def test_disguised_words_are_restored_and_scored(spark):
    draw = random.Random(7)
    clean = ["river", "stone", "garden", "window", "paper", "summer", "orange", "candle", "forest", "letter"]
    texts = [(i, " ".join(draw.choices(clean, k=12) + (["idiot"] if i % 8 == 0 else []) + draw.choices(clean, k=5))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)] + [(999, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    for text in ("you IDIOT", "such an 1d10t", "i d i o t indeed", "idiooooot!", "an i.d.i.o.t"):
        assert model.score(text) >= toxicity.TOXIC, text
    for text in ("!diot", "an id!ot$", "1diot!", "idioot", "r i v e r i d i o t", "(!d!ot)", "you i d i o t s t o n e"):
        assert model.score(text) >= toxicity.TOXIC, text
    for text in (None, "", "...", "river stone 2024", "garden " * 50_000, "r i v e r s t o n e", "letter!", "1 2 3 4"):
        assert model.score(text) < toxicity.TOXIC
    scored = toxicity.score_toxicity(docs, model)
    assert all((r.score >= toxicity.TOXIC) == (r.doc_id % 8 == 0) for r in scored.collect())
    assert toxicity.train(docs, labels.limit(0)).score("idiot") == 0.0
    # Signs only, and repeated letters that belong to the word.
    for token, word in (("@$$", "ass"), ("as$", "ass"), ("@ss", "ass"), ("'$tupid',", "stupid"), ("letter", "letter")):
        assert word in model.restorer.readings(token)


def test_long_words_in_spelled_out_runs(spark):
    counts = toxicity.letter_counts(spark.createDataFrame([("pseudopseudohypoparathyroidismus stone river " * 50,)], "text string"))
    reader = toxicity.Restorer(toxicity.log_chances(counts))
    assert "pseudopseudohypoparathyroidismus" in reader.readings(" ".join("riverpseudopseudohypoparathyroidismusstone"))


def test_held_out_documents(spark):
    """Recall and precision on labelled documents that training never saw."""
    scored = queries.score_toxicity(spark, tables_dir("sf0.1")).filter("held_out")
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet").select("doc_id", "toxic")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    found, missed, flagged = (n.get(key, 0) for key in ((1, 1), (1, 0), (0, 1)))
    print("found, missed, flagged", found, missed, flagged)
    assert found >= 0.85 * (found + missed)
    assert found >= 0.9 * (found + flagged)
