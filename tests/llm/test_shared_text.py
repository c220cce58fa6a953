"""Prefix trie, decontamination and manifest against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from journeystats.llm import decontamination, merkle, prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, ids int, head string, n_convs int"  # the last three clash with inner names
DOCS = "doc_id bigint, text string, lang string, row_key string, runs int, leaf string"  # the last three clash with inner names
ITEMS = "item_id string, text string, doc_id int, shard int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---------------------------------------------------------------- prefix trie

@pytest.fixture(scope="module")
def turns():
    """Openings shared by few and by many, copies, a long conversation, nulls, ties and repeated rows."""
    rng, rows = random.Random(5), []
    for conv in range(120):
        talk = [("system", "Be brief.")] * (conv % 3 > 0) + [(rng.choice(["user", None]), rng.choice(["hi", "yes", "", None])) for _ in range(rng.randint(1, 5))]
        rows += [(conv, t, role, text) for t, (role, text) in enumerate(talk)]
    rows += [(conv, t, "user", f"copy é {t}") for conv in range(200, 260) for t in range(30)]
    rows += [(300, t, "user", "long" * 1000 if t == 7 else "again") for t in range(2000)]
    rows += [(301, None, "user", "first"), (301, 1, "user", "b"), (301, 1, "user", "a"), (301, 1, "user", "a"), (None, 1, "user", "nobody's")]
    return [(*r, 1, "x", 2) for r in rows]


def brute_trie(rows) -> Counter:
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            role, text = role or "", text or ""
            talks[conv].append((turn is not None, turn or 0, hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest(), text))
    members, ends, size = defaultdict(list), defaultdict(list), {}
    for conv, talk in talks.items():
        path = ()
        members[path].append(conv)
        for *_, turn, text in sorted(talk):
            parent, path = path, hash((path, turn))
            size[path] = (parent, len(text.encode()), size[parent][2] + 1 if parent else 1)
            members[path].append(conv)
        ends[path].append(conv)
    children, leaves, saved = Counter(p for p, *_ in size.values()), Counter(), Counter()
    for node in members:
        own, up = (len(members[node]) - 1) * size[node][1] if node else 0, node
        while True:
            saved[up] += own
            leaves[up] += not children[node]
            if not up:
                break
            up = size[up][0]
    return Counter(
        (min(members[n]), size[n][2] if n else 0, min(members[size[n][0]]) if n else None, len(members[n]), children[n], leaves[n], saved[n],
         sha(",".join(map(str, sorted(ends.get(n, []))))))
        for n in members
    )


@pytest.mark.parametrize("limit", [100, 1500, 50_000])
def test_trie_matches_brute_force_at_any_container_size(spark, turns, limit):
    found = prefix_trie.prefix_trie(prefix_trie.turn_sequences(spark.createDataFrame(turns, TURNS)), limit)
    assert found.columns == prefix_trie.NODE
    assert Counter(map(tuple, found.collect())) == brute_trie(turns)


def test_long_shared_opening_takes_one_burst(spark, turns):
    sequences = prefix_trie.turn_sequences(spark.createDataFrame([r for r in turns if r[0] and 200 <= r[0] < 260], TURNS))
    rows = prefix_trie._burst(sequences, 100).collect()
    assert {(r.top, r.head_conv) for r in rows} == {(30, 200)}


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(none)).collect() == []
    silent = spark.createDataFrame([(7, [], []), (3, [], [])], "conv_id long, ids array<binary>, sizes array<long>")
    assert [tuple(r) for r in prefix_trie.prefix_trie(silent).collect()] == [(3, 0, None, 2, 0, 1, 0, sha("3,7"))]


# ------------------------------------------------------------ decontamination

def plain_words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_hits(docs, items, window: int) -> Counter:
    windows = defaultdict(set)
    for item, text, *_ in items:
        words = plain_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item or "")
    found = Counter()
    for doc_id, text, *_ in docs:
        words, hit, names = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (name := windows.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    names |= name
        found[doc_id, len(words), len(hit), tuple(sorted(names))] += 1
    return found


@pytest.fixture(scope="module")
def tests_and_docs():
    rng = random.Random(8)

    def talk(n, vocabulary=6):
        return " ".join(rng.choice(["Ab", "b,", "c\n", "é", "d-d", "ÀB", "7"][:vocabulary]) for _ in range(n))

    items = [(f"i{i}", talk(rng.randint(1, 25))) for i in range(40)] + [("short", "Ab b"), ("one", "zebra"), ("none", "?!"), ("null", None), (None, "an item without id"), ("i3", "b b b b b c c")]
    docs = [(i, talk(rng.randint(0, 60), 3 + i % 5)) for i in range(80)]
    docs += [(90, None), (91, ""), (92, " \x00 zebra\x7fZEBRA "), (93, "x " * 400_000 + items[5][1]), (94, "an ITEM; without id"), (None, items[2][1]), (3, items[1][1])]
    docs += [docs[4], docs[4]]
    return [(*i, 1, 1) for i in items + items[:3]], [(*d, "en", "x", 1, "y") for d in docs]


@pytest.mark.parametrize(("window", "max_words"), [(4, 500_000), (4, 60), (10, 500_000)])
def test_hits_match_brute_force(spark, tests_and_docs, monkeypatch, window, max_words):
    items, docs = tests_and_docs
    monkeypatch.setattr(decontamination, "PART", 1000)
    found = decontamination.find_test_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window, max_words).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == brute_hits(docs, items, window)


def test_passages_are_cut_and_covered_documents_go(spark):
    items = spark.createDataFrame([("a", "one two three four five")], "item_id string, text string")
    docs = [(1, "Before it. One, two THREE four! After é it."), (2, "one two three four"), (3, "One two,  three."), (4, None), (1, "Before it. One, two THREE four! After é it.")]
    left = decontamination.decontaminate(spark.createDataFrame([(*d, "en", "x", 1, "y") for d in docs], DOCS), items, window=4, max_share=0.5)
    assert left.columns == ["doc_id", "text", "lang", "row_key", "runs", "leaf"]
    cut = (1, "Before it. ! After é it.")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([cut, cut, (3, "One two,  three."), (4, None)])


def test_no_items_or_no_documents(spark, tests_and_docs):
    items, docs = (spark.createDataFrame(rows, kind) for rows, kind in zip(tests_and_docs, (ITEMS, DOCS), strict=True))
    assert decontamination.find_test_items(docs.limit(0), items).collect() == []
    assert {r.n_hit for r in decontamination.find_test_items(docs, items.limit(0)).collect()} == {0}


# ------------------------------------------------------------------- manifest

def test_compression_step_is_sha256():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 1 << 32, (5, 8), dtype=np.uint32)
    state = merkle._add(merkle._add(np.tile(merkle.START, (5, 1)), digests), digests[::-1])
    texts = [bytes(t).decode() for t in merkle._text(digests)]
    ends = [bytes(t).decode() for t in merkle._text(merkle._finish(state, np.full(5, 2)))]
    assert ends == [sha(a, b) for a, b in zip(texts, texts[::-1], strict=True)]


def brute_audit(rows, fanout: int) -> Counter:
    def grow(leaves):
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append([sha(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
        return levels

    groups = defaultdict(list)
    for key, leaf, present, by in rows:
        groups[by].append((key is not None, key or 0, leaf, present))
    names = sorted(groups, key=lambda by: (by is not None, (by or "").encode()))
    trees = {by: grow([leaf for *_, leaf, _ in sorted(groups[by], key=lambda r: r[:3])]) for by in names}
    forest = grow([trees[by][-1][0] for by in names])
    found = Counter()
    for number, by in enumerate(names):
        for i, (known, key, leaf, present) in enumerate(sorted(groups[by], key=lambda r: r[:3])):
            folded, siblings = present or leaf, ""
            for levels, at in ((trees[by], i), (forest, number)):
                for level in levels[:-1]:
                    first, slot = at - at % fanout, at % fanout
                    run = level[first:first + fanout]
                    siblings += "".join(run[:slot] + run[slot + 1:])
                    folded, at = sha(*run[:slot], folded, *run[slot + 1:]), at // fanout
            found[by, key if known else None, leaf, trees[by][-1][0], forest[-1][0], sha(siblings), folded, folded == forest[-1][0]] += 1
    return found


@pytest.mark.parametrize(("fanout", "levels"), [(2, 12), (2, 2), (3, 2), (5, 1)])
def test_audit_matches_brute_force(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, sha(str(i)), sha("changed", str(i)) if i % 7 == 0 else None, ["en", "é", "", None, "e"][min(4, i % 9)]) for i in range(150)]
    rows += [(999, sha("alone"), None, "one row"), (None, sha("no key"), None, "en"), (5, sha("same key"), None, "en"), rows[1], rows[1]]
    leaves = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, leaf string, present string, lang string, tree string, place int")
    assert Counter(map(tuple, merkle.audit(leaves, "lang", "doc_id", fanout).collect())) == brute_audit(rows, fanout)


def test_audit_of_one_and_of_no_row(spark):
    leaves = spark.createDataFrame([(1, sha("a"), None, None)], "doc_id long, leaf string, present string, lang string")
    assert [tuple(r)[2:] for r in merkle.audit(leaves, "lang", "doc_id").collect()] == [(*[sha("a")] * 3, sha(""), sha("a"), True)]
    assert merkle.audit(leaves.limit(0), "lang", "doc_id").collect() == []


def test_leaf_digest_tells_nulls_and_borders_apart(spark):
    docs = spark.createDataFrame([("a", "é"), ("", None), (None, ""), ("aé", "")], "x string, y string")
    found = [r[0] for r in docs.select(merkle.leaf_digest(docs.x, docs.y)).collect()]
    assert found == [sha("1:a2:é"), sha("0:-"), sha("-0:"), sha("3:aé0:")]
