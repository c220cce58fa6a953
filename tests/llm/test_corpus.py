"""Corpus jobs against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from journeystats.llm import chat, html_text, language, packing, quality, secret_scan, simhash, warc
from journeystats.llm.exact_dedup import exact_duplicates
from journeystats.llm.mixing import cycled_weights, mix_sources
from journeystats.llm.tables import apply_decisions, mark_rows, row_key

SCHEMA = "doc_id bigint, text string, lang string, source string, row_key string, size int"  # the last two clash with inner names


def words(rng, n, vocabulary=500):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, nulls, empty, very long and repeated rows."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [t.replace(" ", "\n  ") for t in texts[:12]] + [t + " end" for t in texts[12:24]] + [None, None, "", " \t", words(rng, 30_000)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "x", 1) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id here", "en", "s1", "x", 1), (5, "another text of the same id", "en", "s1", "x", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digests", [True, False])
def test_exact_duplicates(odd_docs, digests):
    rows, docs = odd_docs
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    found = exact_duplicates(docs, digests=digests).collect()
    assert len(found) == len(rows) if digests else len(found) < len(rows)
    for r in found:
        bare = next(b for b in groups if hashlib.sha256(b.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (min(groups[bare])[2], len(groups[bare]))
    kept = Counter(r.text_sha256 for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({r.text_sha256 for r in found})
    rest = apply_decisions(docs, exact_duplicates(docs)).collect()
    assert len(rest) == len(groups) and rest[0].__fields__ == docs.columns


def test_near_duplicates_match_brute_force(odd_docs):
    rows, docs = odd_docs
    found = simhash.near_duplicates(docs, shingle_words=2, max_distance=6).collect()
    codes = [simhash.fingerprint((t or "").encode(), 2) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 6)
    least = {g: min((rows[i][0] is None, rows[i][0]) for i in range(len(rows)) if group[i] == g)[1] for g in group}
    expected = Counter((rows[i][0], f"{codes[i]:016x}", least[group[i]]) for i in range(len(rows)))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert sum(r.kept for r in found) == len(set(group))


def test_fingerprint_counts_every_bit():
    text = "The  quick\nbrown FOX jumps over the lazy dog, the quick brown fox"
    tokens = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 4]).encode(), 42) for i in range(len(tokens) - 3)]
    assert simhash.fingerprint(text.encode(), 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"", 4) == simhash.fingerprint(b" \n", 4) == 0


def test_large_index_nodes_are_split_and_still_whole(spark, monkeypatch):
    rng = np.random.default_rng(1)
    flips = [sum(1 << int(b) for b in rng.choice(20, 3, replace=False)) for _ in range(400)]
    codes = sorted({0x0123456789ABCDEF ^ f for f in flips})
    monkeypatch.setattr(simhash, "NODE_PART", 16)
    table = spark.createDataFrame([(c,) for c in codes], "fingerprint bigint")
    links = [(r.a, r.b) for r in simhash.near_links(table, 2).collect()]

    def groups(pairs):
        root = {c: c for c in codes}
        for _ in range(20):
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert groups(links) == groups([(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2])


def test_mixture_hits_its_targets(odd_docs, spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randint(5, 60)), "en", rng.choice(["a", "b", "c", None]), "x", 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (
        sorted(map(tuple, mix_sources(docs, cycled_weights(docs, (3, 1, 2)), 1.5).select("doc_id", "size", "taken").collect())) for _ in range(2)
    )
    assert first == again and all(t in (0, s, 2 * s) for _, s, t in first)
    by_source = mix_sources(docs, cycled_weights(docs, (3, 1, 2)), 1.5).groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in by_source)
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r["size"] for r in by_source))
    rows, docs = odd_docs
    assert mix_sources(docs, cycled_weights(docs, (3, 1, 2)), 1.5).count() == len(rows)


def test_documents_without_words_are_not_repeated_more_often(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else "one two three", "en", "small" if i < 40 else "large", "x", 1) for i in range(400)], SCHEMA)
    weights = spark.createDataFrame([("small", 9.0), ("large", 1.0)], "source string, weight double")
    copies = mix_sources(docs, weights, budget=1.5, max_repeats=2).where("source = 'small'").toPandas()["copies"]
    assert set(copies) == {2}


def test_encoder_equals_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode, rng = packing.Encoder(file.read()), random.Random(7)
    parts = [" ", " ", "\n", "\t", "a", "B", "'s", "é", "<|endoftext|>", "12", ".", "word", " "]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_is_whole_and_within_limits(odd_docs):
    rows, docs = odd_docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    limits = packing.Limits(tokens=256, segments=8, loss_tokens=200)
    pieces = packing.pack_documents(docs, path, 1, limits, prompt_col="lang").toPandas()
    pieces["length"] = pieces.tokens.str.len() // 4
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256 and len(sequence) <= 8
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = sum(len(tokenizer.encode(p or "", add_special_tokens=False).ids) + len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, p, *_ in rows)
    assert pieces.length.sum() == expected
    longest = pieces[pieces.doc_id == 88].sort_values("start")
    ids = tokenizer.encode(rows[88][2] or "", add_special_tokens=False).ids + tokenizer.encode(rows[88][1], add_special_tokens=False).ids + [1]
    assert zlib.crc32(b"".join(longest.tokens)) == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_quality_statistics_and_outliers(spark, odd_docs):
    rng = random.Random(9)
    clean = [(i, words(rng, rng.randint(60, 300), 5000), "en", "a", "x", 1) for i in range(300)]
    junk = [(1000 + i, words(rng, 100, 5000).replace(" ", "### "), "en", "a", "x", 1) for i in range(20)]
    found = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(clean + junk, SCHEMA)).collect()}
    assert all(found[i].kept for i, *_ in clean) and not any(found[i].kept for i, *_ in junk)
    rows, docs = odd_docs
    judged = quality.judge_quality(docs).collect()
    texts = {r[0]: r[1] or "" for r in rows if r[0] not in (None, 5)}
    for r in judged:
        if r.doc_id in texts:
            tokens = texts[r.doc_id].split()
            runs = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
            seen = Counter(runs)
            covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
            assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(tokens), sum(map(len, tokens)), len(covered))
    assert len(judged) == len(rows)


def test_scatter_matches_a_search_from_many_halves(spark):
    """The estimate ignores a fifth of junk, and no half found from 50 random starts lies closer together."""
    rng = np.random.default_rng(4)
    mix = np.array([[1.0, 0, 0, 0], [0.5, 0.3, 0, 0], [0.2, 0.1, 2.0, 0], [0, 0, 0.3, 0.5]])
    groups = {"a": rng.normal(size=(400, 4)) @ mix.T, "b": 5 + rng.normal(size=(300, 4))}
    groups["a"][:80] += 30
    rows = [("all", name, *map(float, x)) for name, xs in groups.items() for x in xs]
    names = quality.STATISTICS
    table = spark.createDataFrame(rows, ["corpus", "lang", *names])
    prior = quality._quartile_scatter(table, ["corpus"], names)
    start = prior.first()
    lower = np.tril_indices(4)

    def full(triangle):
        out = np.zeros((4, 4))
        out[lower] = triangle
        return out + np.tril(out, -1).T

    for found in quality.robust_scatter(table, ["corpus", "lang"], names, prior).collect():
        xs = groups[found.lang]
        own = len(xs) / (len(xs) + quality.PRIOR_DOCUMENTS)
        best = (np.inf, None, None)
        for _ in range(50):
            near, last = xs[rng.permutation(len(xs))[: len(xs) // 2]], np.inf
            while True:
                centre = near.mean(0)
                scatter = own * quality.HALF_FACTOR * np.cov(near.T, bias=True) + (1 - own) * full(start.scatter)
                volume = np.linalg.slogdet(scatter)[1]
                if volume > last - 1e-9:
                    break
                last = volume
                distance = np.einsum("ij,jk,ik->i", xs - centre, np.linalg.inv(scatter), xs - centre)
                near = xs[np.argsort(distance)[: len(xs) // 2]]
            best = min(best, (volume, centre, scatter), key=lambda x: x[0])
        assert np.linalg.slogdet(full(found.scatter))[1] < best[0] + 0.05
        spread = np.sqrt(np.diag(best[2]))
        assert np.allclose(found.centre / spread, (own * best[1] + (1 - own) * np.array(start.centre)) / spread, atol=0.2)
        assert np.allclose(full(found.scatter) / np.outer(spread, spread), best[2] / np.outer(spread, spread), atol=0.2)


def test_each_source_sets_its_own_norm(spark):
    """Texts full of signs are usual in one source and outliers in the other, though the rules and limits are the same."""
    rng = random.Random(12)

    def rows(first, n, source, signs):
        return [(first + i, " ".join(w + "+=" * (rng.random() < signs) for w in words(rng, rng.randint(200, 400), 3000).split()), "en", source, "x", 1) for i in range(n)]

    docs = rows(0, 300, "prose", 0.05) + rows(1000, 300, "code", 0.8) + rows(2000, 15, "prose", 0.8) + rows(3000, 15, "code", 0.05)
    docs += [(4000 + i, docs[0][1], "en", "prose", "x", 1) for i in range(900)]  # many copies of one text do not become the norm
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert np.mean([kept[d[0]] for d in docs if d[0] < 2000]) > 0.97
    assert not any(kept[i] for i in (*range(2000, 2015), *range(3000, 3015)))


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    pages = [(1, "http://a.example/x y", "é" * 3000), (2, None, None), (3, "http://b.example/", ""), (4, "u", "same"), (9, "u", "same"), (9, "u", "same")]
    folder = "file://" + tempfile.mkdtemp(prefix="warc-")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), folder, "2024-01-01T00:00:00Z")
    chunks = warc.read_archives(archives, folder).collect()
    payload = b"".join(c.data for c in sorted(chunks, key=lambda c: c.chunk) if c.record_id == "1")
    assert payload == ("é" * 3000).encode() and sum(c.record_id == "1" for c in chunks) == 6
    ends = sorted((c.record_id, c.record_type, c.refers_to, c.payload_bytes) for c in chunks if c.last)
    assert ends == [("1", "response", None, 6000), ("2", "revisit", "3", 0), ("3", "response", None, 0), ("4", "revisit", "9", 4)] + [("9", "response", None, 4)] * 2
    digests = {c.record_id: c.payload_digest for c in chunks if c.last}
    assert digests["1"] == base64.b32encode(hashlib.sha1(payload).digest()).decode() and digests["2"] == digests["3"]


def test_languages_are_recovered(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh ", "bb": "ghijklmn ", "cc": "mnopqrst "}
    rows = [(i, "".join(rng.choice(letters[lang]) for _ in range(80)), lang) for i, lang in enumerate(list(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 4 != 2"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 + 3!", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify_languages(docs.union(odd), model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())
    far = language.identify_languages(spark.createDataFrame([(1, "жзик " * 9)], "doc_id int, text string"), model, max_distance=0.5)
    assert far.first().lang_pred == "und"


def test_letter_runs_are_counted_a_few_texts_at_a_time():
    texts = ["Ab  c1", "", "!", " é\ud800x", "ΑΣ", "a", "\n\n", "zu Fuß. "] * 9  # made up, with odd characters

    def runs(text, first):
        symbols = [ord(c) if c.isalpha() else 32 for c in text.lower() + "\n"]
        symbols = [s for s, before in zip(symbols, [ord("a") if first else 32, *symbols]) if s != 32 or before != 32]
        for length in (1, 2, 3):
            for start in range(len(symbols) - length + 1):
                run = 0
                for i, symbol in enumerate(symbols[start : start + length]):
                    run = (run * 0x9E3779B97F4A7C15 + symbol + i + 1) % 2**64
                yield (run ^ run >> 29) * 0xBF58476D1CE4E5B9 % 2**64 >> 52

    parts = list(language.letter_runs(texts))
    assert max(len(counts) for counts, _ in parts) <= language.TEXTS_COUNTED < len(texts)
    found = [{place: n for place, n in enumerate(row) if n} for counts, _ in parts for row in counts.tolist()]
    assert found == [Counter(runs(text, i == 0)) for i, text in enumerate(texts)]
    assert [some for _, known in parts for some in known] == [any(map(str.isalpha, text)) for text in texts]


def test_copies_enter_the_language_sample_once(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 100)
    rows = [(f"text {i}" if i % 2 else "copy", "aa") for i in range(160)]
    sample = language.sample_texts(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(r.text for r in sample.collect()) == sorted({t for t, _ in rows})


def test_main_text_and_site_template(spark):
    page = '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav>Menu</nav><article><h1>Head &amp; more</h1><p>One<br>two<p>Th<b>re</b>e</article><div class="comments">Hi</div><footer>F</footer>'
    assert html_text.main_text(page) == "Head & more\n\nOne two\n\nThree"
    assert html_text.main_text("") == "" and html_text.main_text("<p>" * 3000 + "deep") == "deep"
    plain = [(i, "http://h.example/a", f"<body><div>Our shop since 1999</div><p>Story number {i} is a long one</p></body>") for i in range(12)]
    rows = [*plain, (50, "http://h.example/b", None), (51, None, "<div>Our shop since 1999</div>")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3] == "Story number 3 is a long one" and found[50] == "" and found[51] == "Our shop since 1999"


def test_common_blocks_of_main_text_stay_on_large_hosts(spark):
    pages = [(i, "http://h.example/a", f"<div>Our shop since 1999</div><p>Dish number {i} is a long one</p><ul><li>Salt</li><li>Spice {i}</li></ul>" if i < 12
              else f"<div>Our shop since 1999</div><p>Dish number {i} is a long one</p>") for i in range(40)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found[3] == "Dish number 3 is a long one\n\nSalt\n\nSpice 3" and found[30] == "Dish number 30 is a long one"


def test_names_of_wrappers_do_not_hide_the_article():
    story = "<article><p>Story</p><div class='share-price'>Price 5</div><div class='share-buttons'>Send</div></article>"
    for names in ("page has-sidebar", "no-sidebar", "sidebar"):
        assert html_text.main_text(f"<div class='{names}'>{story}</div><div class='site-footer'>F</div>") == "Story\n\nPrice 5"
    assert html_text.main_text(f"<div class='related'><article>Other</article></div>{story}") == "Story\n\nPrice 5"


def test_box_repeated_inside_articles_is_template(spark):
    """Removed from marked articles, too; an article that many pages copy stays whole."""
    box = "<div class='x'>Members save ten percent</div>"
    pages = [(i, "http://h.example/a", f"<article><p>Story {i}</p>{box}<p>Its end {i}</p></article>") for i in range(40)]
    pages += [(100 + i, "http://copy.example/a", "<article><p>One text</p></article>") for i in range(40)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found[3] == "Story 3\n\nIts end 3" and found[103] == "One text"


def test_template_is_found_beside_a_long_notice(spark):
    notice = "All prices include tax and are valid while stocks last, see our terms"
    pages = [(i, "http://h.example/a", f"<div>Start Shop Basket</div><p>Mug {i}</p><div>{notice}</div>") for i in range(12)]
    copies = [(100 + i, "http://copy.example/a", "<div>Start</div><p>One text</p>") for i in range(12)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages + copies, "page_id int, url string, html string")).collect()}
    assert found[3] == "Mug 3" and found[103] == "Start\n\nOne text"


def test_roles_are_recovered(spark, monkeypatch):
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(2, 12)):
            role = "assistant" if turn % 2 else "user"
            text = words(rng, 80 if turn % 2 else 6) + ("" if turn % 2 else "?")
            rows.append((conv, turn, role if conv % 3 else None, text, role))
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, truth string")
    for stretch in (1024, 3):  # short stretches must give the same path
        monkeypatch.setattr(chat, "STRETCH", stretch)
        found = {(r.conv_id, r.turn): r.role for r in chat.recover_roles(messages).collect()}
        assert all(found[c, t] == truth for c, t, _, _, truth in rows)
    transcript = "System: be brief\nUser: hi\nhow are you?\nAssistant: fine\n### Human\nok"
    said = "It printed:\nuser: root\nAnswer: yes"
    given = spark.createDataFrame([(1, 0, "user", "Assistant: hello?"), (1, 1, "Assistant", said), (1, 2, "user", "ok")], "conv_id int, turn int, role string, text string")
    assert [(r.role, r.content) for r in sorted(chat.recover_roles(given).collect(), key=lambda r: r.turn)] == [("user", "Assistant: hello?"), ("assistant", said), ("user", "ok")]
    odd = spark.createDataFrame([(1, 0, None, transcript), (None, None, None, None), (2, None, "USER", "")], "conv_id int, turn int, role string, text string")
    found = sorted((r.conv_id or 0, r.piece, r.role, r.content) for r in chat.recover_roles(odd).collect())
    assert found[1:5] == [(1, 0, "system", "be brief"), (1, 1, "user", "hi\nhow are you?"), (1, 2, "assistant", "fine"), (1, 3, "user", "ok")]
    assert found[5] == (2, 0, "user", "") and len(found) == 6


def test_secrets_are_told_from_other_tokens(spark):
    rng = random.Random(6)

    def token(n):  # made-up credentials
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    rows = [(i, f'set token = "{token(40)}" then mail someone.{i}@mail.example.com and antidisestablishmentarian', "src") for i in range(200)]
    rows += [(500, None, None), (501, "", "src"), (502, f"my password={token(24)} ok", None)]
    candidates = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id int, text string, source string"), path_col="source")
    model = secret_scan.fit_filter(secret_scan.clear_cases(candidates.where("doc_id % 2 = 0")))
    found = secret_scan.scan(candidates, model).collect()
    assert len(found) == 601
    assert all(r.is_secret == bool(re.fullmatch("[0-9a-f]+", r.candidate)) for r in found)


def test_short_and_broken_passwords_are_candidates(spark):
    # All credentials here are made up for the test.
    cases = {
        "password = hunter2!": ["hunter2!"], 'login {"pwd":"a#1%b&c$","user":"x"} ok': ["a#1%b&c$"], "passwd: abcdefgh12345678!xy#9, then": ["abcdefgh12345678!xy#9"],
        "database_password=k7$Q": ["database_password=", "k7$Q"], "Server=a;Password=p&4!;User Id=sa": ["p&4!"], "<password>s3&x</password>": ["s3&x"],
        "/a?token=0123456789abcdef01&user=me": ["0123456789abcdef01"], "secret = decode('0123456789abcdef01')": ["0123456789abcdef01"],
        "password = getpass()": [], "a forgotten password is no loss": [], 'password = ""': [], "x = hunter2!": [],
    }
    texts = list(cases)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = secret_scan.find_candidates(docs).orderBy("doc_id", "place").collect()
    found = {t: [r.candidate for r in rows if r.doc_id == i] for i, t in enumerate(texts)}
    assert found == cases
    assert all(r.credential_word and r.assigned for r in rows if len(r.candidate) < 16)
    rng = random.Random(3)
    secrets = ["".join(rng.choice("abcdefghkmABCDEFGHKM23456789!#$%&") for _ in range(rng.randint(8, 15))) for _ in range(400)]
    logins = [(i, f'password = "{s}" and password = none, mail someone.{i}@mail.example.com') for i, s in enumerate(secrets)]
    candidates = secret_scan.find_candidates(spark.createDataFrame(logins, docs.schema))
    model = secret_scan.fit_filter(secret_scan.clear_cases(candidates.where("doc_id % 2 = 0")))
    judged = secret_scan.scan(candidates.where("doc_id % 2 = 1"), model).collect()
    assert len(judged) == 600 and all(r.is_secret == (r.place == 0) for r in judged)


def test_rare_secrets_are_learned(spark):
    rng = random.Random(8)
    rows = [(i, f"mail someone.{i}@mail.example.com") for i in range(4000)]
    rows += [(i, f"token = {rng.getrandbits(160):040x}") for i in range(5000, 5020)]  # made-up credentials
    candidates = secret_scan.find_candidates(spark.createDataFrame(rows, "doc_id int, text string"))
    model = secret_scan.fit_filter(secret_scan.clear_cases(candidates), max_findings=40)
    assert {r.doc_id for r in secret_scan.scan(candidates, model).where("is_secret").collect()} == set(range(5000, 5020))


def test_empty_tables(no_docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [
        exact_duplicates(no_docs), simhash.near_duplicates(no_docs), quality.judge_quality(no_docs), packing.pack_documents(no_docs, path, 1),
        mix_sources(no_docs, cycled_weights(no_docs, (3, 1, 2)), 1.5), language.identify_languages(no_docs, language.fit_languages(no_docs)),
        secret_scan.find_candidates(no_docs), html_text.extract_text(spark.createDataFrame([], "page_id int, url string, html string")),
        chat.recover_roles(spark.createDataFrame([], "conv_id int, turn int, role string, text string")),
    ]
    assert all(r.isEmpty() for r in results)


def test_encoder_takes_very_long_white_space():
    """A run of five million spaces, and shorter ones that the other library can still encode."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = packing.Encoder(file.read())
    for text in ("ab" + " " * 12_001 + "cd", "ab " + " \n" * 12_000, "a" + "  \n" * 9000 + "!b" + "\t" * 10_000 + "'s", "　" * 10_500 + "7"):
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encode("x" + " " * 5_000_000 + "y")) > 0


def test_tiny_documents_fill_whole_sequences(spark):
    from journeystats.llm.queries import packed

    docs = spark.createDataFrame([(i, "a b" if i % 9 == 0 else None) for i in range(9000)], "doc_id long, text string").coalesce(1)
    sums = [r[1] for r in packed(docs).groupBy("sequence_id").agg(F.sum("length")).collect()]
    assert all((n & (n - 1)) == 0 for n in sums) and sums.count(2048) >= 5


def test_marks_reach_the_rows_of_many_files_without_moving_them(spark, tmp_path, capsys):
    n = 70_000  # more rows in a file than one bitmap has bits
    ids = spark.range(0, n, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'x' AS row_key")
    ids.unionByName(ids.selectExpr("doc_id + 100000 AS doc_id", "text", "row_key")).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    chosen = F.col("doc_id") % 7 == 0
    keys = docs.where(chosen | (F.col("doc_id") == 5)).select(row_key("doc_id", "text").alias("row_key"), chosen.alias("seventh"), (F.col("doc_id") == 5).alias("fifth"))
    marked = mark_rows(docs, keys)
    assert marked.columns == ["doc_id", "text", "row_key", "seventh", "fifth"] and marked.count() == 2 * n
    assert marked.where((F.col("seventh") != chosen) | (F.col("fifth") != (F.col("doc_id") == 5))).isEmpty()
    capsys.readouterr()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table of decisions were large
    try:
        decisions = docs.select(row_key("doc_id", "text").alias("row_key"), (~chosen).alias("kept"))
        rest = apply_decisions(docs, decisions)
        rest.explain()
        assert rest.where(chosen).isEmpty() and rest.count() == marked.where("not seventh").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
