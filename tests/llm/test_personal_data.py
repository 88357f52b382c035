"""Identifiers of a fixed form against plain rules, and those that only their context gives away.

All names, numbers and addresses are made up for the test.
"""

import random
import re
import time

from gamereach.llm.personal_data import KINDS, find_personal_data

from .rows import documents, texts

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in twice) % 10 == 0


def plain(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((KINDS.index(kind), *m.span()))
    return sorted(out)


def found(spark, rows, **options):
    got = find_personal_data(documents(spark, rows), **options).collect()
    return [(r.doc_id, [tuple(s) for s in r.base], [tuple(s) for s in r.found]) for r in got]


def test_fixed_forms(spark):
    rng = random.Random(1)
    parts = ["a@b.c", "%x@d-e.f", "@", ".", "1.2.3.4", "300.1.1.1", "0007.0.255.0", "4111 1111-1111 1111", "4111111111111112", "5", "+1 (23) 456-78 90",
             "+", "(", ") ", "é😀", " ", "  ", "x", "12", "+12345678", "-", "\n", "..", "a.b@c", "mail me@home.org."]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))) for i in range(3000)] + list(enumerate(texts(), 5000))
    got = {i: base for i, base, _ in found(spark, rows)}
    assert got == {i: plain(text) for i, text in rows}
    assert {s[0] for spans in got.values() for s in spans} == {0, 1, 2, 3}


def test_contexts_give_unseen_identifiers_away(spark):
    phones = [(i, f"Some text {i}. Please call me under +1 555 0100{i:03d} today.") for i in range(12)]
    mails = [(100 + i, f"Some text. You may write to user{i}@mail.example, or not.") for i in range(12)]
    new = [(200, "Well then, call me under 555 0199 887 tonight."), (201, "They said: write to jane.roe (at) mail.example, always."),
           (202, "The serial number 555 0199 888 is no phone."), (203, "No link here, but 5550199887 again.")]
    got = {i: (base, more) for i, base, more in found(spark, phones + mails + new)}
    text = dict(new)
    assert [text[i][a:b] for i in text for _, a, b in got[i][1]] == ["555 0199 887", "jane.roe (at) mail.example", "5550199887"]
    assert [got[i][1][0][0] for i in (200, 201, 203)] == [3, 0, 3]
    assert all(base == plain(dict(phones + mails + new)[i]) for i, (base, _) in got.items())
    assert all(not more for i, (_, more) in got.items() if i < 200)


def test_mixed_contexts_give_nothing_away(spark):
    rows = [(i, f"It was for {'+1 555 0100' if i % 2 else '10.0.0.'}{i + 100} again.") for i in range(30)] + [(99, "It was for 555 0199 887 again.")]
    assert all(not more for _, _, more in found(spark, rows))


def test_odd_rows(spark):
    """Texts without an identifier, repeated rows, rows without an id, and long runs that could take quadratic time."""
    long = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "+1" + "(" * 400_000, "a@" + "b." * 200_000 + "c", "1 " * 200_000, "+12 " * 20_000]
    rows = [(1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c"), (None, "a@b.c"), *enumerate(long, 10)]
    began = time.time()
    got = found(spark, rows)
    assert time.time() - began < 100
    assert sorted((i or 0, base) for i, base, _ in got if (i or 0) < 10) == [(0, [(0, 0, 5)]), (1, []), (2, []), (3, [(0, 0, 5)]), (3, [(0, 0, 5)])]
    assert {i: base for i, base, _ in got if (i or 0) >= 10}[14] == [(0, 0, 400_003)]
    assert find_personal_data(documents(spark, [])).count() == 0
