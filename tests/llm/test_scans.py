"""URL filters, license notices and personal data against plain searches; all identifiers here are made up for the tests."""

import os
import random
import re
import time

from bazaar.llm import license_scan, personal_data, queries, url_filter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def phrase_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())


def test_phrases_and_notices():
    scan = lambda t: license_scan.Scanner([*license_scan.PHRASES, *license_scan.NOTICES]).scan(t.encode())
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["CC", "by", " ", "-", "all", " rights ", "reserved", "é", "General", " Public ", "license", "."]) for _ in range(60))
        n, found = scan(text)
        assert (n, sorted((m[1], m[0]) for m in found if m[5])) == phrase_places(text)
    _, found = scan("x\nLicensed under the Apahce Licence, Version 2.0.")
    assert [(m[0], m[1], m[2]) for m in found] == [("apache-2.0", 1, 8)] and 0.9 < found[0][4] < 1
    assert scan("we licensed the apache helicopter version to them") == (8, []) and scan("") == (0, [])


def test_licenses_are_told_apart():
    scan = lambda t: {m[0] for m in license_scan.Scanner(license_scan.NOTICES).scan(t.encode())[1]}
    cases = {
        "released under the MPL license": set(),
        "Licensed under the Apache License, Version 1.1": set(),
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 4.0 license": {"cc-by-nc"},
        "licensed under a Creative Comons Attribution 4.0 license": {"cc-by"},
        "relased under the MIT licence": {"mit"},
        "the GNU Affero General Public Licence": {"agpl"},
        "Licensed under the EUPL": {"eupl"},
        "Permission to use, copy, modify, and/or distribute this softwre for any purpose with or without fee is hereby granted": {"isc"},
    }
    assert {t: scan(t) for t in cases} == cases


def naive(text):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", *m.span()) for m in email.finditer(text)]
    out += [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in card.finditer(text) if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m[0])) <= 15]


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(4)
    for size in (12, 40, 200):
        for _ in range(1500):
            text = "".join(rng.choice("aB.@@..-+ (1234567890000)é_%") for _ in range(size))
            assert personal_data.plain_spans(text) == naive(text)
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    assert personal_data.plain_spans("a" * 300000 + "1" * 300000) == []


def test_disguises_map_back():
    cases = {
        "write to jane.roe (at) example (dot) org now": ("email", "jane.roe (at) example (dot) org"),
        "jane at example dot org": ("email", "jane at example dot org"),
        "mail jаne@exаmple.org!": ("email", "jаne@exаmple.org"),
        "call plus four nine three zero one two three four five six soon": ("phone", "plus four nine three zero one two three four five six"),
        "ｊane＠example．org": ("email", "ｊane＠example．org"),
        "from 192[.]168[.]1[.]20 on": ("ip", "192[.]168[.]1[.]20"),
        "host 10 dot 0 dot 0 dot 1.": ("ip", "10 dot 0 dot 0 dot 1"),
        "ask john dot smith at example dot com": ("email", "john dot smith at example dot com"),
    }
    for text, (kind, part) in cases.items():
        found = personal_data.spans(text)
        assert (kind, part) in [(k, text[a:b]) for k, a, b, _ in found], (text, found)
    for clean in ("look at example.org today", "one two three, go", "he was at home dot", "née à Сочи", ""):
        assert personal_data.spans(clean) == []


def test_many_identifiers_in_one_text():
    text = "10.1.2.3 " * 100_000 + "mail jane@exаmple.org"  # one letter of another script
    started = time.process_time()
    found = personal_data.spans(text)
    assert len(found) == 100_001 and found[-1][3] and time.process_time() - started < 20


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "jane@example.org CC BY", "x")]
    df = spark.createDataFrame(rows, "doc_id int, text string, spans string").selectExpr("*", "1 as matches", "'a' as n_words")
    found = {(r.doc_id, len(r.spans)) for r in personal_data.find_personal_data(df).collect()}
    assert found == {(1, 0), (2, 0), (3, 1)}
    scanned = license_scan.find_notices(df).collect()
    assert sorted((r.doc_id, r.n_words, len(r.matches)) for r in scanned) == [(1, 0, 0), (2, 0, 0), (2, 0, 0), (3, 5, 1)]
    assert personal_data.find_personal_data(df.limit(0)).count() == license_scan.find_notices(df.limit(0)).count() == url_filter.count_terms(df.limit(0), "text").count() == 0


def test_urls(spark):
    rows = [
        ("https://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://b.net", "b.net", "", None, "allow"),
        ("http://b.net/", "b.net", "/", "net/", "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        ("http://cheap-pills.example.com/x", "cheap-pills.example.com", "/x", None, "block"),
        ("http://essex.example.com/cheaply", "essex.example.com", "/cheaply", None, "allow"),
        ("x://casino?a=/b://c", "casino", "", None, "block"),
        ("http://a.example/free%20porn%20videos", "a.example", "/free%20porn%20videos", None, "block"),
        ("http://freeporn.example/", "freeporn.example", "/", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    df = spark.createDataFrame([(r[0], "was there") for r in rows], "url string, strict_terms string")
    out = url_filter.count_terms(df)
    host, path = url_filter.host(out.url), url_filter.path(out.url)
    got = out.select("url", host, path, url_filter.longest_rule(host, path, queries.URL_RULES), url_filter.rejected()).collect()
    for r, want in zip(got, rows):
        assert tuple(r)[:4] == want[:4]
        assert want[3] or r[4] == (want[4] == "block")


def test_whole_tables(spark, tables_root):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(tables_root, scale)
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        found = queries.license_notices(spark, folder).collect()
        assert len(found) == len(texts)
        for r in found:
            n, places = phrase_places(texts[r.doc_id])
            starts = [i for i, _ in places]
            assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
            assert r.base_labels == ",".join(sorted({x for _, x in places})) and 0 <= r.score <= 1
        for r in queries.personal_data_digests(spark, folder).collect():
            want = naive(texts[r.doc_id] or "")
            assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(w[0] == k for w in want) for k in personal_data.KINDS]
            assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(r.spans.split(","))
        assert queries.url_verdicts(spark, folder).count() == spark.read.parquet(os.path.join(folder, "pages.parquet")).count()
