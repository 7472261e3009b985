"""The divergence audit against a plain computation. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fiscal_lens.llm import source_divergence as audit
from fiscal_lens.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, ordinal string, tile string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly(rows):
    in_documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        in_documents[lang].update(set(terms))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_documents[lang].items() if n >= 3]
        p = {}
        for s in (*names, None):
            total = sum(counts[lang, s][t] for t in kept) + len(kept)
            p[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 1) // total for t in kept}

        def away(a, b, t, p=p):
            return (p[a][t] - p[b][t]) ** 2 // p[b][t]

        for s in names:
            pairs = [(-sum(away(s, o, t) for t in kept), o.encode()) for o in names - {s}]
            own = [t for t in kept if counts[lang, s][t] and p[s][t] > p[None][t]]
            terms = sorted((-away(s, None, t), t.encode()) for t in own)[: audit.TOP_TERMS]
            for part, found in (("pair", sorted(pairs)), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def corpus():
    draw = random.Random(3)
    terms = ["Über", "the", "THE", "of", "ñu", "\U0001f600", "a", "ab", "abc", "bc", "x1y", "don't", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (i, " ".join(draw.choices(terms, k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "S3", None]))
        for i in range(60)
    ]
    rows += [rows[5]] * 3 + [(None, None, "fr", "s1"), (None, "12 3", "fr", "s2"), (9, "rare", "it", "only"), (10, "z" * 300_000, "en", "s1")]
    return [(*r, "x", "y") for r in rows]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_computation(spark, monkeypatch, small):
    if small:  # many transducers, rounds and tiles
        for name, value in {"TRANSDUCER_TERMS": 5, "BROADCAST_BYTES": 300, "TILE_TERMS": 3, "TOP_TERMS": 4}.items():
            monkeypatch.setattr(audit, name, value)
    rows = corpus()
    found = audit.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plainly(rows)


def test_empty_table(spark):
    assert audit.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_billionths_are_exact():
    import numpy as np

    draw = random.Random(1)
    pairs = [(n := draw.randrange(1, 10**14), draw.randrange(n, 2 * 10**14)) for _ in range(500)]
    counts, totals = (np.array(x) for x in zip(*pairs, strict=True))
    assert audit.billionths(counts, totals).tolist() == [1 + 10**9 * c // t for c, t in pairs]


def test_transducer_gives_places_in_the_vocabulary():
    draw = random.Random(2)
    for size in (0, 1, 30):
        for _ in range(30):
            words = [bytes(draw.choices(b"abc", k=draw.randint(0, 6))) for _ in range(60)]
            vocabulary = sorted(set(words[:size]))
            places = {t: k for k, t in enumerate(vocabulary)}
            found = Transducer.build(vocabulary).ordinals(pa.array(words, pa.binary()).slice(3))
            assert found.tolist() == [places.get(w, -1) for w in words[3:]]
    # Shared endings are stored once: ten terms with one ending take few states.
    assert len(Transducer.build([b"%dending" % i for i in range(10)]).accepting) == 8
