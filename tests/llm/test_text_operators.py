"""The text operators against brute-force versions, on small rows with odd cases.

All texts, licence notices and labels here are made up for the tests.
"""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fiscal_lens.llm import decontamination, html_text, language_model, licenses, mixing, near_duplicates
from fiscal_lens.llm import quality_model, quality_rules, repeated_passages, sharding

WORDS = [f"w{k}" for k in range(400)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts, exact and near copies, a shared passage, a repeated row, null, empty and long texts."""
    rng = random.Random(7)
    out = [(k, prose(rng, rng.randint(3, 200)), f"s{k % 4}") for k in range(60)]
    base = prose(rng, 120)
    for k in range(60, 85):
        words = base.split()
        for _ in range(k % 4):
            words[rng.randrange(120)] = "changed"
        out.append((k, " ".join(words), "s0"))
    passage = prose(rng, 110)
    out += [(k, f"{prose(rng, 90)} {passage} {prose(rng, 20)}", "s1") for k in range(85, 100)]
    out += [(100, None, None), (101, "", "s2"), (102, " \n\t ", None), (103, prose(rng, 30_000), "s3")]
    out += [(104, "a b", "s3"), (105, "a b", "s3"), (106, "É x É x É x", "s3"), (106, "É x É x É x", "s3"), (107, "x" * 900, "s1")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Columns whose names the operators use themselves.
    return df.selectExpr("*", "1 AS key", "2 AS shard", "3 AS n_tokens").repartition(5)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def linked_groups(sets):
    """The smallest id each id is connected with, by comparing all pairs."""
    group = {i: i for i, _ in sets}
    for _ in sets:
        for (i, a), (j, b) in itertools.combinations(sets, 2):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_find_every_link(docs, rows):
    sets = [(i, shingles(t)) for i, t, _ in rows]
    group = linked_groups(sets)
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.component_id, r.kept) == (group[r.doc_id], group[r.doc_id] == r.doc_id)
        assert r.n_shingles == len(dict(sets)[r.doc_id])
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The repeated row and the blank texts: one of the former stays, the latter are no copies.
    assert kept.count() == len(set(group.values()))


def test_short_texts_are_linked_through_long_lists(spark):
    # Texts of 6 to 10 words, each with 20 versions that go on with another word.
    texts = []
    for n in range(6, 11):
        base = " ".join(f"t{n}x{k}" for k in range(n))
        texts += [base, *(f"{base} end{k}" for k in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == linked_groups([(i, shingles(t)) for i, t in enumerate(texts)])


def test_repeated_passages_are_cut_exactly(docs, rows):
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    want = {}
    for (i, _, _), t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k : k + 400] = True
        want[i] = bytes(b for b, g in zip(t, gone, strict=True) if not g), int((np.diff(np.r_[0, gone]) == 1).sum())
    got = repeated_passages.without_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.remaining), r.n_spans) == want[r.doc_id]


def test_index_pieces_do_not_change_the_strings():
    data, ends = repeated_passages.raw_bytes(pa.array(["ab" * 700, None, "xyz" * 200]))
    for piece in (1 << 20, 150):
        _, _, n, _, _ = repeated_passages.entries(data, ends, piece=piece)
        assert n.sum() == (1400 - 399) + (600 - 399)


def test_sharding_digest_moves_the_texts(docs, monkeypatch):
    shuffle, moved = sharding.shuffle_into_shards, []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df, *a, **kw: moved.append(df.columns) or shuffle(df, *a, **kw))
    sharding.sharding_digest(docs, 7)
    assert moved == [docs.columns]


def test_shards_are_even_and_gapless(docs, rows):
    got = sharding.shuffle_into_shards(docs, 7).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, t or "") for i, t, _ in rows)
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    for shard, n in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mixing_digest(docs).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    taken, size, target = Counter(), Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    total = sum(size.values())
    assert math.isclose(sum(target.values()), min(total, 3 * total), rel_tol=1e-6)
    for s, t in target.items():
        assert t <= 3 * size[s] + 1e-6 and abs(taken[s] - t) <= 0.01 * t + 10


def test_the_schedule_decides_the_mix(spark):
    sized = spark.createDataFrame([(k, k, f"s{k % 3}", 100) for k in range(90)], "row long, key long, source string, size long")

    def taken(point):
        pieces = mixing.mix(sized, point=point).select("row", "target", "n_taken").collect()
        by_source, targets = Counter(), {}
        for r in pieces:
            by_source[r.row % 3] += r.n_taken
            targets[r.row % 3] = r.target
        return by_source, targets

    even, targets = taken(mixing.van_der_corput)
    golden, _ = taken(lambda k: (k * 0.6180339887498949) % 1)
    assert targets == {0: 1500, 1: 3000, 2: 4500} and golden != even
    for found in (even, golden):
        assert all(abs(found[s] - t) <= 10 for s, t in targets.items())
    # All slots at one point go to one source; the others keep the slot that each source has.
    one_sided, _ = taken(lambda k: k * 0.0)
    assert one_sided == {0: 9000, 1: 1, 2: 1}


def test_language_model_counts_and_probabilities(docs, rows):
    got = {r.doc_id: r for r in language_model.text_likelihoods(docs.select("doc_id", "text")).collect()}
    import zlib

    tokens = {i: (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split() + [""] for i, t, _ in rows}
    counts = Counter(w for i, t, _ in rows if zlib.crc32(str(i).encode()) % 7 != 2 for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, r in got.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens[i]), rel_tol=1e-9)
        assert -1e7 < r.score < 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    chain = language_model.HiddenMarkov(*(x / x.sum(axis=-1, keepdims=True) for x in (rng.random(3), rng.random(3), rng.random((3, 3)))), rng.random((5, 3)))
    text = np.array([0, 4, 2, 2])
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        p = chain.start[path[0]] * chain.emit[text[0], path[0]]
        for k in range(1, 4):
            p *= chain.move[path[k - 1], path[k]] * chain.emit[text[k], path[k]]
        total += p
    logs, _ = chain.forward(text, np.array([0]), np.array([4]), np.array([True]))
    assert math.isclose(logs[0], math.log(total), rel_tol=1e-5)
    # Expected counts: one start, three moves, four emissions.
    counts = chain.expected(text, np.array([0]), np.array([4]), np.array([True]))
    assert np.allclose([counts[:3].sum(), counts[3:12].sum(), counts[12:].sum()], [1, 3, 4], rtol=1e-4)


def test_leaks_are_found_whole_and_reordered(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, 40)) for k in range(8)] + [(8, "one two"), (9, None), (10, "")]
    first = items[0][1].split()
    texts = [
        (0, f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 9)}"),
        (1, " ".join(first[20:] + ["and", "then"] + first[:20])),
        (2, prose(rng, 300)),
        (3, " ".join(first[:9])),
        (4, "so one, two!"),
        (5, None),
        (6, items[3][1]),
    ]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 60):
        found = decontamination.find_leaks(docs, benchmark, block_words=block_words).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 0), (4, 8), (6, 3)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [2, 3, 5]


def test_tiles_do_not_overlap():
    tiles = decontamination.tile(np.arange(20, dtype=np.uint64), np.r_[np.arange(10, 20), np.arange(3, 12)].astype(np.uint64), 5)
    assert sorted(tiles) == [(3, 10, 7), (10, 0, 10)]


@pytest.mark.parametrize(
    ("expression", "labels", "free"),
    [
        ("MIT", {"mit"}, True),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0", {"gpl", "apache"}, True),
        ("(MIT OR GPL-3.0+) AND LGPL-2.1", {"mit", "gpl", "lgpl"}, False),
        ("MIT AND (BSD-3-Clause", {"mit", "bsd"}, True),
        ("MIT */ some code", {"mit"}, True),
    ],
)
def test_license_expressions(expression, labels, free):
    assert licenses.evaluate(expression) == licenses.Terms(frozenset(labels), free)


def test_license_places():
    found = licenses.scan("Under the MIT License, or the Apache\nLicense. mit-license CC BY-NC. SPDX-License-Identifier: ISC OR GPL-2.0")
    assert found.places == [("mit", 2), ("apache", 6), ("mit", 8), ("cc-by", 10)]
    assert {"isc", "gpl", "cc-by-nc"} <= found.labels and found.score == 1.0
    assert licenses.scan(None).labels == set() and licenses.scan("submit license").places == []


def test_page_text_by_host_consensus(spark):
    page = '<html><head><title>T</title></head><body><nav><a href="/">Menu</a></nav><div class="post"><h1>Head &amp; tail</h1><p>Some <b>bo</b>ld text\n of the article.<p>More.</div><div class="comments"><p>Nice!</p></div><footer>&copy;</footer></body></html>'
    broken = '<body><div class="post"><p>Cut off<script>var x = "</p>";</script> here'
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", broken), (3, None, None), (4, "x", ""), (5, "http://b.example", "plain words")]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & tail Some bold text of the article. More.", 2: "Cut off here", 3: "", 4: "", 5: "plain words"}


def page_text(source):
    return html_text.main_text(html_text.read_page(source), None)


def test_page_text_keeps_all_parts_of_an_article():
    parts = f'<h1>Title</h1><div class="lead">Lead.</div><div class="content">{"Long text. " * 20}</div>'
    want = " ".join(["Title Lead.", *["Long text."] * 20])
    for page in (f"<article>{parts}</article>", f'<div class="post">{parts}</div>'):
        assert page_text(f'<body><div><a href="/">Home</a></div>{page}</body>') == want
    assert page_text(f"<body><div>Slogan.</div><article>{parts}</article></body>") == want


def test_page_text_is_not_lost_for_a_part_of_a_class_name():
    advert = '<div class="ad">An advert that is longer than the text.</div>'
    for tag in ('main class="has-sidebar"', 'article class="post category-search"', 'main class="search"', 'div class="no-comments"'):
        assert page_text(f"<body><{tag}><p>All of it.</{tag.split()[0]}></body>") == "All of it."
    assert page_text(f'<body><article class="share">All of it.</article>{advert}</body>') == "All of it."
    # Forms and side matter around the whole page.
    assert page_text('<body><form><div class="widget"><p>All of it.</div></form><div class="ad">Ad</div></body>') == "All of it."


def test_quality_rule_counts(docs, rows):
    got = {r.doc_id: r for r in quality_rules.quality_digest(docs).collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words)) and not (r.base_failed and r.kept)


def test_quality_model_tells_noise_from_prose(spark):
    rng = random.Random(1)
    texts = [(k, prose(rng, 80) if k % 2 else "$$$ ".join(prose(rng, 40).upper().split())) for k in range(300)] + [(300, None), (301, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)] + [(None, 1), (999, 0), (3, None)], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 302 and len(held) > 30 and all(r.predicted == r.doc_id % 2 for r in held)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    for operator in (
        near_duplicates.near_duplicates, repeated_passages.repeats_report, sharding.sharding_digest, mixing.mixing_digest,
        licenses.license_report, quality_rules.quality_digest, language_model.text_likelihoods,
    ):
        assert operator(none).count() == 0, operator.__name__


def test_fitting_the_quality_model_makes_one_large_matrix():
    counts = np.random.default_rng(1).poisson(0.1, (1500, quality_model.TERMS)).astype(np.uint16)
    tracemalloc.start()
    try:
        quality_model.NeighbourModel.fit(counts, np.arange(1500) % 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * 4 * counts.size
