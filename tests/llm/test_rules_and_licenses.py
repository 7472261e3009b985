"""Quality counts and licences against plain computations. All texts are made up for the tests."""

import random
import re

import pytest

from fiscal_lens.llm import licenses, quality_rules


@pytest.mark.parametrize(
    ("line", "labels"),
    [
        ("see LICENSE", set()),
        ("see the MIT file", set()),
        ("MIT or see LICENSE", {"mit"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}),
        # The words "cc by" are a phrase of their own as well.
        ("(Zlib OR CC-BY-SA-4.0) AND LicenseRef-Own", {"zlib", "cc-by", "cc-by-sa", "licenseref-own"}),
    ],
)
def test_only_known_identifiers_are_labels(line, labels):
    found = licenses.scan(f"# SPDX-License-Identifier: {line}\n")
    assert found.labels == labels and (found.score > 0) == bool(labels)


def test_counts_equal_a_plain_computation(spark):
    rng = random.Random(6)
    words = ["the", "of", "Öl", "a#b", "$", "x|y", "word!", "long" * 6, "日本"]
    texts = [None, "", " \n\n ", "one"]
    texts += ["".join(rng.choice(words[: rng.randint(2, 9)]) + rng.choice([" ", " ", "\n", "\t", " \n"]) for _ in range(rng.randint(1, 120))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, _m string")
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        counts = got[k].counts
        assert (counts.n_words, counts.word_chars) == (len(found), sum(map(len, found)))
        assert counts.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert counts.n_dup_lines == len(lines) - len(set(lines))
        assert counts.n_repeat_words == len(repeated)
        assert got[k].base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found))
        assert got[k]._m == "kept"


def test_stop_words_do_not_judge_other_scripts(spark):
    cyrillic = " ".join(f"слово{k} текст" for k in range(40))
    latin = " ".join(f"wort{k} téxt" for k in range(40))
    docs = spark.createDataFrame([(1, cyrillic), (2, latin)], "doc_id long, text string")
    assert {r.doc_id: r.failed_rules for r in quality_rules.quality_digest(docs).collect()} == {1: [], 2: ["stop_word_share"]}
