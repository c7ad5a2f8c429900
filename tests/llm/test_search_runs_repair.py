"""Vector search, periodic runs and conversation repair against brute force, on small made-up rows with odd ones."""

import hashlib
import heapq
import random
import re

import numpy as np
import pytest

from civicflow.llm import conversation_repair, jobs, periodic_runs, vector_search

NAN, INF = float("nan"), float("inf")


# ---------------------------------------------------------------- search

def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id bigint, embedding array<float>, tile string, score int")


def plain_search(rows, queries, k):
    """All scores, sorted."""
    scale = lambda v: [int(np.floor(256 * float(np.float32(x)))) for x in v]
    found = set()
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(scale(x), scale(v))), i) for i, v in rows if i != q and len(v) == len(x))
        found |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("size, tile_rows", [(3, 40), (40, 7), (64, 1000)])
def test_search_equals_sorting_all_scores(spark, size, tile_rows):
    rng = np.random.default_rng(size)
    rows = [(i, (rng.standard_normal(size) * rng.choice([0.1, 1, 30])).tolist()) for i in range(100)]
    rows += [(i, rows[7][1]) for i in range(100, 120)] + [(120, [0.0] * size), (121, [1e6] * size)]  # ties, zero, very long
    odd = [(200, None), (201, []), (202, [None] * size), (203, [NAN] * size), (204, [INF] + [0.0] * (size - 1)), (None, [1.0] * size)]
    queries = rows[::5] + rows[-2:]
    found = vector_search.nearest(vectors(spark, rows + odd), vectors(spark, queries + odd), k=4, tile_rows=tile_rows)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_search(rows, queries, 4)


def test_search_with_few_candidates_returns_all_of_the_same_size(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0])]
    found = vector_search.nearest(vectors(spark, rows), vectors(spark, rows)).orderBy("query_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 256 * 128), (2, 1, 1, 256 * 128)]
    assert vector_search.nearest(vectors(spark, []), vectors(spark, rows)).count() == 0
    assert vector_search.nearest(vectors(spark, rows), vectors(spark, [])).count() == 0


# ------------------------------------------------------------------ runs

def plain_runs(words):
    """Every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(6, 4 * q) and not any(words[i:i + size - p] == words[i + p:i + size] for p in range(1, q)):
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def wordy(rng):
    """Words over few letters, mostly with a part that repeats itself."""
    words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randrange(60))]
    if len(words) > 8 and rng.random() < 0.7:
        a, p = rng.randrange(len(words)), rng.randrange(1, 9)
        words = [*words[:a], *[words[a + (i - a) % p] if a + (i - a) % p < i else words[i] for i in range(a, len(words))], *words[:9]]
    return words


def test_runs_equal_a_search_for_every_period():
    rng = random.Random(11)
    for _ in range(3000):
        words = wordy(rng)
        assert periodic_runs.find_runs(periodic_runs.word_ids([w.encode() for w in words])) == plain_runs(words), words


def test_runs_of_long_texts():
    for words in (["a"] * 30_000, [str(i % 7000) for i in range(30_000)]):
        (start, length, period), = periodic_runs.find_runs(periodic_runs.word_ids([w.encode() for w in words]))
        assert (start, length, period) == (0, 30_000, len(set(words)))


def test_collapsed_texts_and_their_digests(spark):
    rng = random.Random(12)
    texts = [None, "", " \t\n", "no no no no no no", "no\x0bno no no no no no no", "é " * 40 + "end"]
    texts += [" ".join(wordy(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.periodic_run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for n, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {i for s, size, q in runs for i in range(s + q, s + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert ([tuple(r) for r in found[n].runs], found[n].text) == (runs, kept)
        s, size, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert tuple(digests[n]) == (n, len(runs), s, size, q, size and 1000 * size // q,
                                     sha("".join("%d,%d,%d\n" % r for r in runs)), sha(kept))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- repair

def plain_edits(code):
    """Cheapest edits by trying them in order of cost, then of their letters."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(code) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for due in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", i, roles + due))
        if i < len(code):
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, roles))
            if not code[i].isdigit():
                extra = 3 * code[i].isupper()
                heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles + code[i].lower()))
                for due in "ua":
                    heapq.heappush(queue, (cost + extra + 3, edits + "R", i + 1, roles + due))


def test_edits_are_the_cheapest_and_first_of_equal_ones():
    rng = random.Random(13)
    for _ in range(500):
        code = "".join(rng.choices("ssuuuaaaxSUAX1234", k=rng.randrange(6)))
        cost, edits = conversation_repair.cheapest_edits(code)
        assert (cost, "".join(e[::2] for e in edits)) == plain_edits(code), code


def test_a_long_conversation_needs_only_edits_at_its_faults():
    code = "s" + "ua" * 40_000 + "a" + "ua" * 40_000
    cost, edits = conversation_repair.cheapest_edits(code)
    changed = [(i, e) for i, e in enumerate(edits) if e not in ("K-", "")]
    assert (cost, changed) == (3, [(80_001, "IuK-")])


# Chat turns made up for the test, some of them damaged on purpose.
CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", " \t"), (4, "assistant", "Well")],
    3: [(None, None, "Who?"), (5, "tool", None), (7, "user", "So.")],
    4: [(None, "user", "")],
    5: [(2, "assistant", "Yes. \n"), (1, "assistant", "No.")],
}


def test_repaired_conversations_and_their_audits(spark):
    rows = [(c, t, r, x, "y") for c, chat in CHATS.items() for t, r, x in chat] + [(None, 1, "user", "Lost.", "y")]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    found = {r.conv_id: r for r in jobs.conversation_audits(chats).collect()}
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be brief.\nuser:Hi.\nassistant:Hello!"),
        2: (2, 1, 1, 1, 2, 11, "KDDK", "user:Hi.\nassistant:Well"),
        3: (1, 1, 0, 0, 2, 10, "RDR", "user:Who?\nassistant:So."),
        4: (0, 1, 0, 0, 0, 4, "D", ""),
        5: (0, 0, 0, 0, 1, 3, "RK", "user:No.\nassistant:Yes. \n"),
    }
    for conv, (*numbers, text) in expected.items():
        assert tuple(found[conv])[1:] == (*numbers, hashlib.sha256(text.encode()).hexdigest()), conv
    assert set(found) == set(expected)
    assert jobs.conversation_audits(chats.limit(0)).count() == 0


def test_one_conversation_across_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", 7)
    rows = [(9, n, "user" if n % 2 else "assistant", f"Line {n}.") for n in range(1, 101) if n != 50]
    repaired, report = conversation_repair.repair(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    assert tuple(report.first()) == (9, 1, 0, 0, 0, 1, 3)
    messages = repaired.orderBy("place", "part").collect()
    assert [(m.place, m.role, m.text) for m in messages if m.edit == "I"] == [(49, "assistant", "")]
    assert [m.role for m in messages] == ["user", "assistant"] * 50
