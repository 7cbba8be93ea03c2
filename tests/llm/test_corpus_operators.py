"""Corpus operators against brute force, exact round trips and held-out accuracy.

The texts are made up for these tests; some imitate insults or benchmark items.
"""

import base64
import hashlib
import os
import random
import re
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from almacen.llm import repeated_text
from almacen.llm.contamination import benchmark_hits, cut_hits
from almacen.llm.fingerprints import hashes, likeness, winnow, with_next_text
from almacen.llm.jobs import page_licenses
from almacen.llm.licenses import RESERVED, scan_licenses
from almacen.llm.near_duplicates import near_duplicates
from almacen.llm.piece_tokens import PieceEncoder, decode_pieces, encode_pieces
from almacen.llm.prefilter import keep_possible
from almacen.llm.shards import lookup_table, place_on_shards
from almacen.llm.stages import cut_benchmark_passages, drop_near_copies
from almacen.llm.token_files import SequenceReader, encode_words, read_token_files, write_token_files
from almacen.llm.toxicity import fit_toxicity, toxicity
from almacen.llm.web_archive import page_records, read_archive, write_archive

ODD = [(None, "no id"), (1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (5, "one"), (6, "é" * 300), (7, "x" * 5000)]


def texts(spark, rows):
    """With an extra column whose name an operator uses for itself."""
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def varied():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(150)]
    rows = []
    for i in range(150):
        own = list(base)
        for _ in range(rng.randrange(16)):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((10 + i, " ".join(own[: rng.randrange(90, 150)])))
    return rows


def test_near_duplicates_match_all_pairs(spark, varied):
    rows = varied + [(1, None), (2, ""), (3, "a b"), (4, "A  b")]
    sets = {}
    for i, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        n = min(5, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(texts(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def repeated(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(data[s : s + length])
        out[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("piece", [1 << 22, 1000])
def test_repeated_text_matches_brute_force(spark, varied, monkeypatch, piece):
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", piece)
    rows = varied[:60] + [(300, "a" * 500), (301, "é" * 90), (302, "x" + "é" * 90), (303, None), (304, "b" * 99)]
    cut = repeated_text.remove_repeated_text(texts(spark, rows))
    assert {r.doc_id: bytes(r.kept) for r in cut.select("doc_id", "unrepeated.kept").collect()} == repeated(rows)


def test_benchmark_hits_and_cut(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None)], "item_id long, text string")
    rows = [(1, f"Before, {item.upper()} after."), (2, "a Tiny-item here"), (3, item.rsplit(" ", 2)[0]), (4, None)]
    hits = benchmark_hits(texts(spark, rows), benchmark)
    found = {r.doc_id: r for r in hits.withColumn("left", cut_hits("text", "benchmark_hits.spans")).collect()}
    assert [tuple(s) for s in found[1].benchmark_hits.spans] == [(1, 12)] and found[1].left == "Before,  after."
    assert found[1].benchmark_hits["items"] == ["7"] and found[2].benchmark_hits["items"] == ["8"]
    assert found[2].left == "a  here" and not found[3].benchmark_hits.spans and found[4].left is None


def test_near_copies_under_a_repeated_id(spark, varied):
    first, other = varied[0][1], " ".join(f"other{i}" for i in range(50))
    rows = [(1, first), (5, first + " end"), (5, other), (5, other), (7, other + " end"), (None, first)]
    left = drop_near_copies(spark, texts(spark, rows), "").collect()
    found = sorted((r.doc_id or 0, r.text) for r in left)
    assert found[:2] == [(0, first), (1, first)] and len(found) == 3 and found[2] == (5, other)


def test_short_benchmark_items_spare_common_words(spark, tmp_path):
    # Made-up benchmark items.
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    spark.createDataFrame([(1, "the end"), (2, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "this is the end of it"), (2, "The end."), (3, f"so {item} it is the end")]
    cut = cut_benchmark_passages(spark, texts(spark, rows), str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in cut} == {1: rows[0][1], 2: ".", 3: "so  it is the end"}


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(1)
    signs = [*"abcde \n\tth▁é漢😀ﬁ09.,²", "  ", "the ", "<s>", "\x00", " " * 20]
    samples = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000)] + [" " * 400, "漢" * 900]
    assert [np.frombuffer(encoder.encode(s), np.int32).tolist() for s in samples] == encoder.processor.encode(samples)
    coded = decode_pieces(encode_pieces(texts(spark, ODD), path), path).collect()
    assert all(r.decoded == (r.text or "") and r.ids[-1] == 2 for r in coded) and len(coded) == len(ODD)


def test_token_files_round_trip(spark, varied, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = sorted(varied + [(1, None), (2, "It's  ONE, two.. İ."), (3, "a <|EndOfText|> b<|ENDOFTEXT|>. <|endoftext|>,")])
    write_token_files(encode_words(texts(spark, rows), path, end_id=2), str(tmp_path / "files"), sequence_length=64)
    found = {r.id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    library, start = Tokenizer.from_file(path), 0
    index = {r.id: r for r in spark.read.parquet(str(tmp_path / "files" / "index")).collect()}
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        reader = SequenceReader(str(tmp_path / "files" / index[i].file))
        assert reader.ids(index[i].offset, len(ids)).tolist() == ids
        start += len(ids)
    assert len(reader.sequence(0)[0]) == len(reader.sequence(0)[1]) == 64


ARCHIVED = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


@pytest.mark.parametrize("smallest", [0, 3])
def test_archive_matches_plain_grouping(spark, tmp_path, smallest):
    # One url holds what looks like header lines.
    pages = [(1, "http://a/", "<p>x"), (2, "http://b/\r\nWARC-Payload-Digest: sha1:FAKE", "<p>x"), (3, None, None), (4, "http://c/", ""),
             (5, "http://a/?q=WARC-Payload-Digest: sha1:FAKE WARC-Refers-To: <urn:page:9>", "é"), (6, "http://d/", "é"), (None, "u", "<p>x"), (9, "x", "y" * 9000)]
    frame = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, address string")
    write_archive(page_records(frame, min_revisit_bytes=smallest, archived_at=ARCHIVED), str(tmp_path / "a"))
    found = {r.record_id: r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(pages)
    for i, url, html in pages:
        data = (html or "").encode()
        first = min(j for j, _, h in pages if j is not None and (h or "") == (html or ""))
        revisit = first != i and len(data) >= smallest
        row = found[i]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (bytes(row.payload), row.payload_digest) == (data, digest)
        assert (row.record_type, row.refers_to) == (("revisit", str(first)) if revisit else ("response", None))
        lines = row.header.split("\r\n")
        assert lines[0] == "WARC/1.1" and lines[-2:] == ["", ""] and "WARC-Date: 2024-05-06T07:08:09Z" in lines
        assert f"Content-Length: {0 if revisit else len(data)}" in lines and len(bytes(row.block)) == (0 if revisit else len(data))
        assert "WARC-Target-URI: " + (url or "").replace("\r", "%0D").replace("\n", "%0A") in lines
    assert spark.read.parquet(str(tmp_path / "a" / "payloads")).count() == len({html or "" for _, _, html in pages})


def test_archive_of_nothing(spark, tmp_path):
    write_archive(page_records(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).isEmpty()


def test_shards_are_even_and_stable(spark):
    full = lookup_table([f"s{i}" for i in range(10)], 1009)
    less = lookup_table([f"s{i}" for i in range(9)], 1009)
    assert {full.count(i) for i in range(10)} == {100, 101}
    assert sum(a != b for a, b in zip(full, less, strict=True) if a != 9) < 200
    placed = place_on_shards(texts(spark, ODD), ["a", "b"]).collect()
    assert len(placed) == len(ODD) and len({r.shard for r in placed if r.doc_id == 5}) == 1


def test_fingerprints(spark, varied):
    rows = ODD[1:6] + varied[:20]
    chained = {r.id: r.next_text for r in with_next_text(texts(spark, rows)).collect()}
    order = sorted(rows, key=lambda r: r[0])
    assert chained == {i: order[(n + 1) % len(order)][1] for n, (i, _) in enumerate(order)}
    pairs = spark.createDataFrame([("a b c", "A  b c"), ("", None), ("a " * 50, "z"), (varied[0][1], varied[0][1])], "a string, b string")
    both = winnow(winnow(pairs, "a", "x"), "b", "y").withColumns({"x": hashes(F.col("x")), "y": hashes(F.col("y"))})
    assert [r[0] for r in both.select(likeness("x", "y")).collect()] == [1.0, 1.0, 0.0, 1.0]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 200))]
        if i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["zonkish", "zonkers", "zonkward"]))  # invented insults
        rows.append((i, " ".join(text)))
    documents = texts(spark, rows + [(None, "x"), (1000, None)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3000, None)], "doc_id long, toxic int")
    scored = toxicity(documents, fit_toxicity(documents, labels)).collect()
    held_out = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 5 == 0) for r in held_out]) > 0.97 and len(scored) == 602


def test_toxicity_of_very_long_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghiklmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    insults = ["zonkish", "quimbert", "vuxward"]  # invented for this test

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    toxic = np.arange(1000) % 5 == 0
    rows = [(i, f"{prose(100)} {rng.choice(insults) if bad else ''} {prose(100)}") for i, bad in enumerate(toxic)]
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, toxic int")
    model = fit_toxicity(texts(spark, rows), labels)
    for n in (10_000, 200_000):
        text = prose(n)
        assert model.score(text) < 0.3
        assert all(model.score(f"{text} {insult} {text}") >= 0.3 for insult in insults)


def test_licenses_inherit_from_the_nearest_directory(spark):
    rows = [("LICENSE", "The MIT License (MIT)"), ("a/COPYING", "Licensed under the Apache License, Version 2.0"),
            ("a/b/c.py", "x"), ("d/e.py", None), ("a/f.py", "# Licensed under CC BY-NC 4.0."), (None, "x")]
    found = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c.py"] == ("Apache-2.0", "a") and found["d/e.py"] == ("MIT", "")
    assert found["a/f.py"] == ("CC-BY-NC-4.0", None) and found[None] == (None, None)


def test_page_licenses_come_from_terms_pages(spark, tmp_path):
    # Made-up pages.
    pages = [(1, "http://a/x/1", "<p>Released under the MIT License</p>"), (2, "http://a/x/2", "<p>text</p>"),
             (3, "https://a/y/terms.html", "<p>Licensed under CC BY 4.0</p>"), (4, "http://a/y/z/4?p=1", "<p>text</p>"),
             (5, "http://a/y/z/4?p=2", "<p>© 2020 A. All rights reserved.</p>"), (6, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.license, r.inherited_from) for r in page_licenses(spark, str(tmp_path)).collect()}
    assert found == {1: ("MIT", None), 2: (None, None), 3: ("CC-BY-4.0", None), 4: ("CC-BY-4.0", "a/y"), 5: (RESERVED, None), 6: (None, None)}


def test_page_licenses_stay_on_their_host(spark, tmp_path):
    # Made-up pages.
    pages = [(1, "http://license/", "<p>Released under the MIT License</p>"), (2, "http://b/x/2", "<p>text</p>"),
             (3, "http://C/terms/", "<p>Licensed under CC BY 4.0</p>"), (4, "HTTPS://c", "<p>text</p>"), (5, "/terms", "<p>Licensed under CC BY 4.0</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: (r.path, r.license, r.inherited_from) for r in page_licenses(spark, str(tmp_path)).collect()}
    assert found[2] == ("b/x/2", None, None) and found[1] == ("license/", "MIT", None)
    assert found[4] == ("c/", "CC-BY-4.0", "c") and found[3][0] == "c/terms"


def test_prefilter_loses_no_partner(spark):
    rows, ids = spark.range(5000), spark.range(0, 5000, 50)
    kept = keep_possible(rows, ids, "id")
    assert ids.join(kept, "id", "left_anti").isEmpty() and kept.count() < 300


def test_empty_tables(spark):
    none = texts(spark, []).limit(0)
    assert near_duplicates(none).isEmpty() and repeated_text.remove_repeated_text(none).isEmpty()
    assert with_next_text(none).isEmpty() and place_on_shards(none, ["a"]).isEmpty()


def test_workers_return_memory_after_a_task():
    from almacen.llm.worker_memory import frugal

    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    pinned = []

    def task(batches):
        small = [b"%1000d" % i for i in range(200_000)]
        pinned.extend(small[::20_000] + small[-1:])  # what lies above free memory keeps it from shrinking by itself
        yield resident()

    run = frugal(task)(iter([]))
    most = next(run)
    assert not list(run) and resident() < most - 100_000_000
