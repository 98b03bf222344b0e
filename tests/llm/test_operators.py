"""Each operator against a brute-force version on small rows, with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortkit.llm import (
    archives,
    decontaminate,
    exact_dedup,
    jobs,
    licenses,
    line_dedup,
    ngram_join,
    packing,
    quality,
    substrings,
    url_filter,
)
from cohortkit.llm.components import components

DOCS = "doc_id long, text string"
SPACE = r"[\x20\x09-\x0D]+"


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def symbol_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: copies, near copies, shared lines and passages, periodic, empty and missing ones."""
    dice = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "Ñandú", "THE", "the"]
    bases = [[dice.choice(vocabulary) for _ in range(dice.choice((4, 40, 130)))] for _ in range(6)]
    odd = ["", None, "x", " X\n", "a " * 90, "a b " * 50, "\n\n", "  　", "one\ntwo\r\nthree four five\n" * 3]
    rows = []
    for i in range(240):
        words = list(dice.choice(bases))
        for _ in range(dice.choice((0, 0, 1, 2, 5))):
            words[dice.randrange(len(words))] = dice.choice(vocabulary)
        text = "".join(w + dice.choice((" ", " ", " ", "  ", "\n", "\t")) for w in words)
        rows.append((i * 7 % 240, odd[i // 8 % len(odd)] if i % 8 == 0 else text))
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(5).cache()


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(spark, corpus, docs):
    groups = defaultdict(list)
    spaced = {i: re.sub(SPACE, " ", text or "") for i, text in corpus}
    for i, text in spaced.items():
        groups[text].append(i)
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert len(found) == len(corpus)
    for i, text in spaced.items():
        first = min(groups[text])
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, first, len(groups[text]), i == first, digest)
    assert exact_dedup.exact_duplicates(empty(spark)).count() == 0


def test_exact_duplicates_of_repeated_and_nameless_rows(spark):
    rows = [(3, "a b"), (3, "a  b"), (None, "a\tb"), (None, "c"), (4, "d")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 1, True), (3, 3, False), (3, 3, False), (3, 3, True), (4, 1, True)
    ]


def test_chunks_rebuild_long_texts(spark):
    text = " ".join(str(i) * 3 + "d a" for i in range(20_000)) + "z" * 30_000
    row = spark.createDataFrame([(1, text)], DOCS).select(exact_dedup.chunks(exact_dedup.one_spaced("text")).alias("c")).first()
    assert "".join(row.c) == text
    assert max(map(len, row.c)) <= exact_dedup.LONGEST + 3


def test_clashing_chunk_hashes_are_told_apart(spark):
    schema = "row long, doc_id long, text_sha256 string, recipe array<struct<hash:bigint,digest:binary>>"
    rows = [(1, 1, "", [(5, b"a"), (6, b"x")]), (2, 2, "", [(5, b"b"), (6, b"x")]), (3, 3, "", [(5, b"a"), (6, b"x")])]
    recipes = spark.createDataFrame(rows, schema)
    lists = {r.doc_id: r.chunks for r in exact_dedup.identified(recipes, exact_dedup.clashing_chunks(recipes)).collect()}
    assert lists[1] == lists[3] != lists[2]


def test_shared_lines(spark, corpus):
    corpus = corpus + [(300 + i, f"a line that many share\nline {i} is no other's\n A LINE that many share") for i in range(20)]
    docs = spark.createDataFrame(corpus, DOCS).repartition(5)
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in corpus:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(line_dedup.drop_shared_lines(docs))
    dropped = 0
    for i, text in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 50
    assert line_dedup.drop_shared_lines(empty(spark)).count() == 0


def test_clashing_columns_are_replaced_and_others_kept(spark):
    rows = [(1, "a line that repeats\nown", "x", 9), (2, "a line that repeats", "y", 9), (None, "a line that repeats", "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, N_Lines int")
    found = line_dedup.drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
    assert {(r.doc_id, r.text, r.place) for r in found.collect()} == {
        (1, "a line that repeats\nown", "x"), (2, "", "y"), (None, "a line that repeats", "z")
    }
    assert {r.place for r in substrings.drop_repeated_passages(docs, 3).collect()} == {"x", "y", "z"}
    assert "place" in quality.score(docs, quality.follow_the_leader([], [])).columns


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(spark, corpus, docs, size, percent):
    sets, above = {}, {}
    for i, text in corpus:
        words = plain_words(lower(text or ""))
        count = max(1, len(words) - size + 1) if words else 0
        sets[i], above[i] = {tuple(words[p : p + size]) for p in range(count)}, i

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                above[b] = a
    found = by_id(ngram_join.near_duplicates(docs, size, percent))
    assert {i: tuple(row)[1:] for i, row in found.items()} == {i: (len(sets[i]), top(i)) for i in sets}


def test_similar_documents_of_unequal_length(spark):
    # 32 of 100 three-word sequences are shared.
    long = [f"w{i}" for i in range(102)]
    docs = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(long[:34]))], DOCS)
    for percent, component in ((30, 1), (33, 2)):
        found = by_id(ngram_join.near_duplicates(docs, size=3, percent=percent))
        assert (found[1].component_id, found[2].component_id) == (1, component)


def test_similar_documents_of_no_rows(spark):
    assert ngram_join.near_duplicates(empty(spark)).count() == 0


def test_similar_documents_with_a_repeated_id(spark):
    """An id may come back with an empty text; its other row still finds its near copy."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, None), (2, text + " more"), (3, "other words")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 3)}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


def test_test_set_passages(spark, corpus, docs):
    items = [(n, " ".join(symbol_words(text)[:30]).upper()) for n, (_, text) in enumerate(corpus[:12])]
    items += [("s", "W3 w4"), ("t", "w5"), ("n", None), ("e", "?!")]
    items = [(str(n), text) for n, text in items]
    phrases = defaultdict(set)
    for item, text in items:
        words = symbol_words(text)
        for p in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[p : p + 10])].add(item)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontaminate.contaminated_spans(docs, benchmark))
    freed = by_id(decontaminate.contaminated_spans(docs, benchmark, cut=True))
    for i, text in corpus:
        words, hit, names = symbol_words(text), set(), set()
        for size in {len(phrase) for phrase in phrases}:
            for p in range(len(words) - size + 1):
                if items_here := phrases.get(tuple(words[p : p + size])):
                    hit |= set(range(p, p + size))
                    names |= items_here
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(names))
        assert symbol_words(freed[i].text) == [w for p, w in enumerate(words) if p not in hit]
        assert hit or freed[i].text == text
    assert sum(row.n_hit for row in found.values()) > 1000


def test_test_set_in_several_blocks(spark, docs, monkeypatch):
    items = [(str(n), f"w{n} w{n + 1}") for n in range(20)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(str, decontaminate.contaminated_spans(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 30)
    assert sorted(map(str, decontaminate.contaminated_spans(docs, benchmark).collect())) == whole
    none = decontaminate.contaminated_spans(docs, benchmark.limit(0))
    assert none.where("n_hit > 0 or size(spans) > 0").count() == 0


@pytest.mark.parametrize("size", [3, 20])
def test_repeated_passages(spark, corpus, docs, size):
    seen, found, removed = set(), by_id(substrings.drop_repeated_passages(docs, size)), 0
    for i, text in sorted(corpus, key=lambda row: row[0]):
        words, gone = plain_words(text), set()
        for p in range(len(words) - size + 1):
            if tuple(words[p : p + size]) in seen:
                gone |= set(range(p, p + size))
            seen.add(tuple(words[p : p + size]))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(words), len(gone), kept)
        removed += len(gone)
    assert removed > 1000
    assert substrings.drop_repeated_passages(empty(spark), size).count() == 0


def test_licences(spark):
    texts = {
        1: "Code.\nLicensed under the Apache License, Version 2.0.",
        2: "All rights reserved. all RIGHTS reserved; all rights",
        3: "This work is licensed under the GNU General Public License, version 3.",
        4: "the license is under the general version of all public things by cc",
        5: None,
        6: "cc by " * 500 + "K",
    }
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    docs = spark.createDataFrame(list(texts.items()), DOCS)
    found = by_id(licenses.scan_licenses(docs, phrases))
    assert found[1].labels == ["apache-2.0"] and found[1].n_phrases == 0 and found[1].first_word is None
    assert tuple(found[2])[1:6] == (8, 2, 0, 3, ["reserved"])
    assert found[3].labels == ["gpl", "gpl-3.0"] and found[3].phrase_labels == ["gpl"] and found[3].first_word == 7
    assert found[4].labels == [] and found[4].score == 0
    assert found[5].n_words == 0
    assert tuple(found[6])[1:6] == (1001, 500, 0, 998, ["cc-by"])
    assert licenses.scan_licenses(empty(spark), phrases).count() == 0


def test_licence_texts_survive_small_changes(spark):
    long = {"mit": licenses.MIT, "bsd": licenses.BSD, "isc": licenses.ISC, "zlib": licenses.ZLIB, "apache-2.0": licenses.APACHE}
    changes = [("hereby", "here"), ("binary forms", "other forms"), ("to anyone", "to all"), ("Version 2.0", "2.0"), ("appear", "be")]
    texts = []
    for label, text in long.items():
        changed = " ".join(text.split())
        for old, new in changes[:4] if label != "isc" else changes[4:]:
            changed = changed.replace(old, new)
        assert changed != " ".join(text.split())
        texts += [(label, f"Some code.\n{text}\nMore code."), (label, f"Some code. {changed} More code.")]
    docs = spark.createDataFrame(list(enumerate(text for _, text in texts)), DOCS)
    found = by_id(licenses.scan_licenses(docs, {}))
    assert [found[i].labels for i in range(len(texts))] == [[label] for label, _ in texts]
    assert all(found[i].score > 0.9 for i in range(0, len(texts), 2))


def licence_places(text, phrases):
    """Starts and labels of the phrases in a text, word by word."""
    own = symbol_words(text)
    wanted = [(phrase.split(), label) for phrase, label in phrases.items()]
    return [(i, label) for i in range(len(own)) for phrase, label in wanted if own[i : i + len(phrase)] == phrase]


def test_licence_job_matches_brute_force(spark, tmp_path):
    parts = ["CC BY", "cc", "by", "General Public License", "all rights", "Reserved", "the", "K", "\u212a", "license."]
    draw = random.Random(5)
    texts = {i: " ".join(draw.choices(parts, k=i % 23)) for i in range(200)} | {900: None, 901: ""}
    spark.createDataFrame(list(texts.items()), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(jobs.licence_labels(spark, str(tmp_path)))
    assert set(found) == set(texts)
    for doc, text in texts.items():
        places, row = licence_places(text, jobs.LICENCE_PHRASES), found[doc]
        starts = [start for start, _ in places] or [None]
        assert (row.n_words, row.n_base) == (len(symbol_words(text)), len(places))
        assert (row.first_word, row.last_word) == (starts[0], starts[-1])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_common_licences_keep_their_labels(spark):
    texts = ["MIT License"] * 20 + ["released under the"] * 3 + ["under the"] * 15 + ["the"] * 18 + ["other"] * 4
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS), {}).collect()
    assert {row.doc_id for row in found if row.labels == ["mit"]} == set(range(20))
    assert all(0 < row.score < 0.5 if row.labels else row.score == 0 for row in found)


def test_packing_keeps_every_token(spark, corpus, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in corpus}
    pieces = packing.packed_documents(docs, path, end_id=2, capacity=64, keep_ids=True).collect()
    back, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(pieces, key=lambda row: (row.doc_id, row.piece)):
        held = np.frombuffer(row.ids, "<u4").tolist()
        assert (len(held), zlib.crc32(row.ids), row.start) == (row.length, row.ids_crc32, len(back[row.doc_id]))
        back[row.doc_id] += held
        sequences[row.sequence_id].append((row.offset, row.length))
    assert back == ids
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.packed_documents(empty(spark), path, end_id=2).count() == 0


@pytest.mark.parametrize("groups", [20, 1024])
def test_packing_plan_is_close_to_the_bound(groups):
    dice = random.Random(5)
    counts = Counter(dice.choice((dice.randrange(1, 1025), dice.randrange(1, 200))) for _ in range(20_000))
    plan = packing.packing_plan(dict(counts), 1024, groups)
    placed = Counter()
    for run in plan:
        placed[run.length] += run.count
    assert placed == counts
    # With few groups, every piece takes up to a group's width more than it needs.
    used = max(run.sequence + run.count for run in plan)
    assert used <= sum(n * c for n, c in counts.items()) / 1024 * (1.08 if groups == 20 else 1.002) + 1


def test_short_pieces_fill_their_sequences():
    dice = random.Random(5)
    assert max(run.sequence + run.count for run in packing.packing_plan({100: 1000}, 1024)) == 100
    counts = Counter(dice.randrange(65, 256) for _ in range(20_000))
    ends, placed = Counter(), Counter()
    for run in packing.packing_plan(dict(counts), 1024):
        placed[run.length] += run.count
        for sequence in range(run.sequence, run.sequence + run.count):
            assert ends[sequence] == run.offset
            ends[sequence] += run.length
    assert placed == counts and max(ends.values()) <= 1024
    assert len(ends) <= sum(n * c for n, c in counts.items()) / 1024 * 1.002 + 1


def arc(version, records):
    """A small ARC file, made up for these tests."""
    head = f"{version} 0 Test\nfields\n\n".encode()
    out = f"filedesc://t 0.0.0.0 20010203040506 text/plain {len(head)}\n".encode() + head
    middle = "" if version == 1 else "200 - - 0 f "
    for url, date, content in records:
        out += f"{url} 1.2.3.4 {date} text/html {middle}{len(content)}\n".encode() + content + b"\n"
    return out


def test_passages_of_rows_that_share_an_id(spark):
    """Each text loses only what it repeats itself; exact copies of a row stay as they are."""
    own, shared = " ".join(f"own{i}" for i in range(30)), " ".join(f"shared{i}" for i in range(30))
    rows = [(1, shared), (2, f"{shared} x"), (2, own), (3, f"y {own}"), (4, "z " * 3), (4, "z " * 3)]
    found = substrings.drop_repeated_passages(spark.createDataFrame(rows, DOCS), size=20).collect()
    assert sorted((r.doc_id, r.n_removed, r.text) for r in found) == [
        (1, 0, shared), (2, 0, own), (2, 30, "x"), (3, 30, "y"), (4, 0, "z z z"), (4, 0, "z z z")
    ]


def test_damaged_payload_shows(spark, tmp_path):
    """The record's header was made up for a payload of other bytes."""
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:ABC\r\nX-Payload-Length: 9\r\n"
    (tmp_path / "one.warc").write_bytes(f"{head}Content-Length: 4\r\n\r\nbody\r\n\r\n".encode())
    row = archives.read_warc(spark, str(tmp_path)).first()
    assert (row.payload_bytes, row.payload_digest) == (4, base64.b32encode(hashlib.sha1(b"body").digest()).decode())


def test_archives_survive_the_way_to_warc(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    page = "é\r\n\r\nWARC/1.0\r\n".encode()
    files = [
        ("one", arc(1, [("http://a/x y", "20010203040506", http + page), ("http://b/", "200102030405", b"bare")])),
        ("two", gzip.compress(arc(2, [("http://c/", "20020203040506", http + page), ("http://d/", "undated", http)]))),
        ("cut", arc(1, [("http://e/", "20030203040506", http + page)])[:-5]),
        ("none", None),
        ("other", b"something else"),
    ]
    found = archives.convert(spark.createDataFrame(files, "path string, content binary"), str(tmp_path / "warc"))
    rows = {row.url: row for row in found.collect()}
    assert set(rows) == {"http://a/x y", "http://b/", "http://c/", "http://d/"}
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    first, again = rows["http://a/x y"], rows["http://c/"]
    assert (first.record_type, bytes(first.payload), first.payload_digest) == ("response", page, digest)
    assert (again.record_type, again.refers_to, again.payload_digest) == ("revisit", first.record_id, digest)
    assert (again.payload_bytes, bytes(again.payload), bytes(again.http_header)) == (len(page), b"", http)
    assert (rows["http://b/"].date, bytes(rows["http://b/"].payload)) == ("2001-02-03T04:05:00Z", b"bare")
    assert rows["http://d/"].payload_bytes == 0


def test_url_rules_and_learnt_verdicts(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "a.com", "/x/"), url_filter.Rule("allow", "b.a.com", "/x/")]
    urls = ["http://Z.com/", "https://a.com/x/1?q", "http://c.b.a.com/x/", "http://xa.com/x/", "ftp://a.com", None, "none", "://q#/x/"]
    found = {r.url: r for r in url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    verdicts = {u: (r.host, r.path, r.rule) for u, r in found.items()}
    assert verdicts == {
        "http://Z.com/": ("z.com", "/", "com/"),
        "https://a.com/x/1?q": ("a.com", "/x/1", "a.com/x/"),
        "http://c.b.a.com/x/": ("c.b.a.com", "/x/", "b.a.com/x/"),
        "http://xa.com/x/": ("xa.com", "/x/", "com/"),
        "ftp://a.com": ("a.com", "", None),
        None: ("", "", None),
        "none": ("", "", None),
        "://q#/x/": ("q", "", None),
    }
    labelled = [(f"http://casino{i}.org/win", "block") for i in range(40)] + [(f"http://school{i}.org/read", "allow") for i in range(40)]
    pages = spark.createDataFrame([("http://casino77.org/win",), ("http://school99.org/read",)], "url string")
    learnt = url_filter.filter_urls(pages, [], spark.createDataFrame(labelled, "url string, verdict string")).collect()
    assert {r.url: r.verdict for r in learnt} == {"http://casino77.org/win": "block", "http://school99.org/read": "allow"}
    assert {r.verdict for r in url_filter.filter_urls(pages, []).collect()} == {"allow"}


def test_quality_of_held_out_texts(spark):
    dice = random.Random(2)
    word = lambda: "".join(dice.choice("aeinrst") for _ in range(dice.randrange(2, 8)))
    rows = []
    for i in range(400):
        good = i % 3 > 0
        rows.append((i, " ".join(word() + ("" if good else dice.choice(("$$$", "***"))) for _ in range(60)), int(good)))
    table = spark.createDataFrame([*rows, (1000, "", None), (1001, None, None)], "doc_id long, text string, label int")
    model = quality.fit(table, table.where("doc_id % 4 > 0").select("doc_id", "label"))
    found = by_id(quality.score(table, model))
    assert all((found[i].score >= 0.5) == bool(label) for i, _, label in rows if i % 4 == 0)
    assert found[1000].score == found[1001].score
