import re

from fathom.llm.identifiers import confident_patterns, find_identifiers

# All identifiers here are made up for the tests.
BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def brute_force(text):
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


TEXTS = [
    None, "", "nothing here", "a@b.c_d@e.f x@y z@w.", "a@b@c.de, é.ü@x.yz 😀 me@mail.example.com", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.255 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 41111111111111111111111", "+1 (415) 555-0100 +12 +1-2-3-4-5-6-7-8-9. ++44 20 7946 0958",
    "w" * 3_000, "1" * 3_000, "a@b" + ".c" * 3_000, "1 " * 3_000, "+" * 1000 + "4 " * 50 + "5555555555554444",
]


def test_known_formats_equal_brute_force(documents):
    rows = list(enumerate(TEXTS + TEXTS[4:6]))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.identifiers if s.kind != "context"] for r in find_identifiers(documents(rows)).collect()}
    assert got == {i: brute_force(t) for i, t in rows}


def test_patterns_discover_unlisted_identifiers(documents):
    rows = [(i, f"please write to me at person{i}@mail.example.com or wait") for i in range(12)]
    rows += [(50, "please write to me at @handle77 or wait"), (51, "chapter one of volume 77 is long"), (52, "chapter one of volume 78 is long")]
    found = {r.doc_id: r.identifiers for r in find_identifiers(documents(rows)).collect()}
    text = dict(rows)
    assert [text[50][s.start:s.end] for s in found[50]] == ["@handle77"] and found[50][0].kind == "context"
    assert found[51] == found[52] == []


def test_addresses_without_digits_are_seeds(documents):
    rows = [(i, f"please write to me at {name}.smith@mail.example.com or wait") for i, name in enumerate(("anna", "ben", "cleo", "dan", "eve", "finn", "gus", "hal"))]
    rows += [(50, "please write to me at @handle77 or wait"), (51, "please write to me at @nobody or wait")]
    found = {r.doc_id: [(s.kind, s.end - s.start) for s in r.identifiers] for r in find_identifiers(documents(rows)).collect()}
    assert found[50] == [("context", 9)] and found[51] == [] and found[0] == [("email", 27)]


def test_only_valid_identifiers_are_seeds(documents):
    rows = [(i, f"the build number is {300 + i}.1.1.1 today") for i in range(12)] + [(50, "the build number is v77 today")]
    assert all(r.identifiers == [] for r in find_identifiers(documents(rows)).collect())


def test_discovered_identifiers_make_further_patterns(spark):
    shared = [f"shared{i}" for i in range(8)]
    uses = [(f"strong {p}", f"seed{p}-{i}", True) for p in range(5) for i in range(40)] + [(f"strong {p}", s, False) for p in range(5) for s in shared]
    uses += [("no seed", s, False) for s in [*shared, "new1"]] + [("unrelated", f"other{i}", False) for i in range(9)]
    got = {r.pattern for r in confident_patterns(spark.createDataFrame(uses, "pattern string, instance string, seed boolean")).collect()}
    assert got == {"no seed", *(f"strong {p}" for p in range(5))}


def test_no_rows(documents):
    assert find_identifiers(documents([])).collect() == []


def test_very_long_texts(documents):
    rows = [(1, "w" * 2_000_000), (2, "1" * 1_000_000), (3, "a@b" + ".c" * 200_000), (4, "10.0.0.1 " * 20_000)]
    found = {r.doc_id: len(r.identifiers) for r in find_identifiers(documents(rows)).collect()}
    assert found == {1: 0, 2: 0, 3: 1, 4: 20_000}
