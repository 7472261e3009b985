"""Personal data against plain patterns over whole texts. All data is made up for the tests."""

import random
import re

from fiscal_lens.llm.personal_data import BASE_KINDS, find, find_personal_data, personal_data_report, without


def by_patterns(text):
    """The base kinds, each by one pattern and a check of what it matched."""

    def digits(found):
        return re.sub("[^0-9]", "", found)

    def checked(number):
        ones = [int(d) for d in reversed(number)]
        return sum(ones[::2] + [2 * d - 9 * (d > 4) for d in ones[1::2]]) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and checked(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, valid) in rules.items() for m in re.finditer(p, text) if valid(m[0])]


def test_base_kinds_equal_patterns():
    draw = random.Random(7)
    for letters in ("ab@.1-", "12.", "0123456789 -", "0123456789", "+12 ().-3", "a@.+ 12-.é\U0001f600\n"):
        for _ in range(4000):
            text = "".join(draw.choices(letters, k=draw.randint(0, 40)))
            assert [s for s in find(text) if s[0] in BASE_KINDS] == by_patterns(text), text


def test_further_kinds_and_masking():
    text = "at ftp://joe:pw@host.org/x by @some_name, IBAN DE89 3704 0044 0532 0130 00 and iban DE00 3704 0044 0532 0130 00"
    found = [(k, text[a:b]) for k, a, b in find(text) if k not in BASE_KINDS]
    assert found == [
        ("login", "ftp://joe:pw@host.org/x"), ("account", "@some_name,"[:-1]), ("iban", "DE89 3704 0044 0532 0130 00")
    ]
    assert without(text, find(text)).startswith("at [LOGIN] by [ACCOUNT], IBAN [IBAN] and iban DE00")
    assert find("so @it is, a@b, x@example.com") == [("email", 16, 29)]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "é +1 (012) 555-0199 a.b@c.de", None), (3, "1 " * 200_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    report = {(r.doc_id, r.spans): r for r in personal_data_report(docs).collect()}
    assert len(report) == 4
    row = report[2, "email:20:28,phone:2:19"]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1)
    masked = {r.doc_id: r for r in find_personal_data(docs, mask=True).collect()}
    assert masked[2].text == "é [PHONE] [EMAIL]" and masked[1].text is None and masked[3].text == "1 " * 200_000
    assert find_personal_data(docs.limit(0)).columns == docs.columns and personal_data_report(docs.limit(0)).isEmpty()
