"""Corpus operators against brute force and exact round trips, on small made-up tables with odd rows."""

import hashlib
import os
import random
from struct import unpack

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import (
    decontamination, embedding_near_dedup, line_quality, packing,
    repeated_passages, simhash_near_dedup, token_files, url_filter, warc,
)
from civicflow.llm.components import connected_components

DOCS = "doc_id bigint, text string, component string, name string"


def documents(spark, texts, first=1):
    """A table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts, first)], DOCS)


def lowest_reachable(near):
    """The smallest position reachable from each position over a matrix of links."""
    label = np.arange(len(near))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label
        label = new


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["w%d" % i for i in range(300)]
    base = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    longer = [base[i] + "\n" + base[i + 1] + "  " + base[i + 2] for i in range(20)]
    return [None, "", " \n", *base, *longer, base[3], base[3], "a a a " * 20, "a " * 50, "é " * 3000]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 199), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_simhash_groups_equal_brute_force(spark, texts):
    rows = simhash_near_dedup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    codes = np.array([simhash_near_dedup.fingerprint(t) for t in texts], np.uint64)
    lowest = lowest_reachable(np.bitwise_count(codes[:, None] ^ codes) <= 2)
    assert [(r.doc_id, r.fingerprint, r.component_id) for r in rows] == [
        (i + 1, f"{codes[i]:016x}", lowest[i] + 1) for i in range(len(texts))]
    kept = simhash_near_dedup.keep_first(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "component", "name"] and kept.count() == len(set(lowest))
    assert simhash_near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_gray_index_finds_all_codes_within_the_limit():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**63, 500, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes ^ np.uint64(5), codes ^ np.uint64(1 << 40)]))
    index = simhash_near_dedup.GrayIndex(np.full(len(codes), simhash_near_dedup.ALL_BITS), codes)
    found = {(a, b) for q, leaf in index.search(codes, 2) for a, b in zip(q.tolist(), leaf.tolist())}
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 2))))


@pytest.mark.parametrize("block_bytes", [500, 10**9])
def test_repeated_passages_equal_brute_force(spark, texts, block_bytes):
    words = [(t or "").encode().split() for t in texts]
    windows = [{tuple(w[j:j + 13]) for j in range(len(w) - 12)} for w in words]
    expected = []
    for i, own in enumerate(words):
        gone = [False] * len(own)
        for j in range(len(own) - 12):
            if any(tuple(own[j:j + 13]) in windows[k] for k in range(i)):
                gone[j:j + 13] = [True] * 13
        expected.append((i + 1, len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g).decode()))
    found = repeated_passages.remove_repeated_passages(documents(spark, texts), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == expected
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_shared_endings_go_wherever_a_text_is_held(spark):
    draw = random.Random(8)
    words = lambda n: " ".join("w%d" % draw.randrange(10**6) for _ in range(n))
    starts, endings = [words(20) for _ in range(80)], [words(13) for _ in range(40)]
    docs = documents(spark, [f"{start} {endings[i % 40]}" for i, start in enumerate(starts)])
    found = repeated_passages.remove_repeated_passages(docs, block_bytes=600).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [0] * 40 + [13] * 40
    assert [r.text for r in found[40:]] == starts[40:]


def test_packing_gives_every_token_once_without_padding(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    odd = [*texts, "a   b \n c\t d ", "x<|endoftext|> y", " lead", "don't"]
    rows = packing.pack_documents(documents(spark, odd), folder).orderBy("doc_id", "start").collect()
    ids, sequences = {}, {}
    for r in rows:
        own = ids.setdefault(r.doc_id, [])
        assert r.start == len(own) and r.length * 4 == len(r.ids)
        own += unpack(f"<{r.length}I", r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(odd, 1)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024 and end & (end - 1) == 0
    assert packing.pack_documents(documents(spark, []), folder).count() == 0


def test_items_are_found_in_long_documents_only_where_they_stand(spark):
    draw = random.Random(2)
    text = lambda n: " ".join("t%d" % draw.randrange(10**6) for _ in range(n))
    items = [text(12), text(40), "too short", None, ""]
    docs = [text(5000) + " " + items[0].upper() + "! " + text(5000), items[1][:-9] + text(50), text(900), None, "", items[0][:40]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for block in (50, 10**6):  # one item a block, or all in one
        found = decontamination.find_items(documents(spark, docs), table, block_chars=block).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 1)]
    clean = decontamination.remove_contaminated(documents(spark, docs), table)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.find_items(documents(spark, docs), table.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["Photosynthesis, chlorophyll?", "yes or no", "水在标准大气压下的沸点是多少摄氏度", "ภาษาไทยไม่มีช่องว่าง", "a"]
    docs = ["about photosynthesis: chlorophyll is", "chlorophyll photosynthesis", "问题:水在标准大气压下的沸点是多少摄氏度?答案是一百",
            "水在沸点是多少", "คำถาม ภาษาไทยไม่มีช่องว่าง ครับ", "yes or no, a"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_items(documents(spark, docs), table).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 0, 1), (3, 2, 1), (5, 3, 1)]


def test_quality_is_learned_from_line_looks(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    good = lambda: "\n".join(" ".join(word() for _ in range(9)) + "." for _ in range(4))
    docs = documents(spark, [good() if i % 2 else good().upper().replace(" ", "!! ") for i in range(120)] + ["", None])
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(1, 81)] + [(90, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in line_quality.with_score(docs, line_quality.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 2 == 0) for i in range(81, 121))
    assert scores[121] == scores[122] == 0
    untrained = line_quality.fit(docs, labels.limit(0))
    assert {r.score for r in line_quality.with_score(docs, untrained).collect()} == {0.0, 0.5}


def edits(a, b):
    """Levenshtein distance, one row of the table at a time."""
    b, places = np.array(list(b)), np.arange(len(b) + 1)
    row = places
    for i, letter in enumerate(a, 1):
        best = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (b != letter))]
        row = np.minimum.accumulate(best - places) + places
    return row[-1]


def test_archives_return_every_payload(spark, scratch):
    pages = [(1, "http://a", "x" * 200), (2, "http://b", "x" * 200), (3, None, None), (4, "u v", "é\r\n\r\n" * 40_000), (5, "c", "s"), (6, "d", "s")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a", records_per_file=2)
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        i: ("revisit", 1) if i == 2 else ("response", None) for i in range(1, 7)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert found[i].digest == hashlib.sha256(payload).hexdigest() and (i == 2 or found[i].payload == payload)


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((60, 40))
    vectors = np.concatenate([base, base[:20] + draw.standard_normal((20, 40)) * 0.3, base[:5], base[:5] * 3])
    cosine = (unit := vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ unit.T >= 0.9
    odd = [None, [], [0.0] * 40, [float("nan")] * 40, [None] * 40, [1.0, 2.0]]
    rows = list(enumerate([*vectors.tolist(), *odd]))
    for tile in (7, 1000):
        found = embedding_near_dedup.near_duplicates(
            spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), tile_rows=tile).orderBy("vec_id").collect()
        assert [r.n_links for r in found] == [*(cosine.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
        assert [r.component_id for r in found] == [*lowest_reachable(cosine).tolist(), *range(len(vectors), len(rows))]


def test_tokens_are_counted_across_block_ends(spark, scratch):
    files = {"a": [5, 9, 0, 0, 3, 0, 7, 7, 7], "b": [1, 2, 3, 0], "c": []}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}")
    for block in (1, 2, 3, 100):
        found = token_files.count_tokens(spark, scratch, 0, id_bytes=2, block_tokens=block).collect()
        assert sorted((r.file[-1], r.document, r.start, r.tokens) for r in found) == [
            ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("a", 3, 6, 3), ("b", 0, 0, 3)]


def test_url_entries_count_only_while_listed(spark):
    changes = spark.createDataFrame([
        ("a", "bad.com", "2026-01-01", True), ("a", "bad.com", "2026-03-01", False),
        ("b", "x.org/ads/", "2026-01-01", True), ("b", None, "2026-01-01", True)],
        "list string, entry string, changed_at string, listed boolean")
    pages = spark.createDataFrame([
        (1, "http://www.bad.com/x", "2026-02-01"), (2, "http://www.bad.com/x", "2026-03-01"), (3, "https://u:p@X.org:80/ads/1?q=/", "2026-03-01"),
        (4, "http://x.org/adsx", "2026-03-01"), (5, None, "2026-03-01"), (6, "", None)], "page_id bigint, url string, fetched_at string")
    found = url_filter.filter_captures(pages, changes)
    assert {r.page_id: r.lists for r in found.collect()} == {1: ["a"], 2: [], 3: ["b"], 4: [], 5: [], 6: []}
    assert found.where("blocked").count() == 2
