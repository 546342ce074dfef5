"""Ranked search, token files and filter audits against brute force and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from etlforge.llm import filter_audit, ranking, reports, token_files

TOKENIZER = "word_bpe_49k.json"
DOCS = "doc_id long, text string, lang string, rank string, bag int, part string, digest string"


def made_up(rng: random.Random, n: int) -> str:
    words = ["the", "The", "of", "É", "x9", "a$b", "naïve", *(f"w{i}" for i in range(60))]
    return "".join(rng.choice(words) + rng.choice([" ", " ", "\n", ", ", "\t"]) for _ in range(n))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, l, "r", 1, "p", "d") for i, t, l in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [made_up(rng, rng.choice([1, 5, 30, 250])) for _ in range(90)]
    found = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(300)]
    found += [(i, texts[0], "en") for i in range(400, 500)]  # one text that many documents share
    found += [(500, None, "fr"), (501, "", None), (502, " \n", "fr"), (503, "w1 " * 60_000, "fr"),
              (504, "<|ENDOFTEXT|> <|endoftext|> It's,'S A.B.C.", "en"), (505, "ΑΣ. İ, Don't?!x\u0301 \x1c", "en"), (7, texts[3], "en"), (None, texts[4], "en"), (None, texts[4], "en")]
    return found


# ---------------------------------------------------------------- ranked search

def best_documents(docs, items, k):
    """The same ranking, one document and query at a time."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counted = [(i, Counter(terms(text))) for i, text, _ in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    asked: dict = {}
    for name, text in items:
        asked.setdefault(name, set()).update(terms(text))
    for name, wanted in asked.items():
        scored = []
        for i, c in counted:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scored)[:k], 1):
            yield name, rank, i, -score


@pytest.mark.parametrize("block_queries", [1000, 2])
def test_search_matches_scoring_every_document(spark, rows, monkeypatch, block_queries):
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", block_queries)
    rng = random.Random(6)
    items = [(i, made_up(rng, 8)) for i in range(6)] + [(1, "w3 W4"), (None, "naïve"), (8, None), (9, "unheard of"), (10, " ?")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = ranking.top_documents(table(spark, rows), queries, k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(best_documents(rows, items, 20), key=key)


def test_search_in_empty_tables_finds_nothing(spark, rows):
    queries = spark.createDataFrame([(1, "w1")], "item_id int, text string")
    assert ranking.top_documents(table(spark, []), queries).count() == 0
    assert ranking.top_documents(table(spark, rows), queries.limit(0)).count() == 0


def test_terms_beyond_sixteen_bits_are_told_apart(spark):
    words = [f"q{i}" for i in range(70_000)]
    docs = table(spark, [(i, words[i * 6999], "en") for i in range(11)])
    got = ranking.top_documents(docs, spark.createDataFrame([(1, " ".join(words)), (2, words[69990])], "item_id int, text string"))
    assert sorted((r.item_id, r.doc_id) for r in got.collect()) == [*((1, i) for i in range(11)), (2, 10)]


# ---------------------------------------------------------------- token files

def test_written_tokens_are_read_back_in_order(spark, rows, tmp_path):
    from tokenizers import Tokenizer

    files = token_files.write_tokens(table(spark, rows), f"{tmp_path}/tokens", TOKENIZER)
    got = sorted(token_files.read_tokens(files, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    encoded = {text: np.array(model.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for _, text, _ in rows}
    assert [r.id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    assert Counter((r.id, bytes(r.ids)) for r in got) == Counter((i, encoded[text]) for i, text, _ in rows)
    ends = np.cumsum([len(r.ids) // 4 for r in got])
    assert [r.start for r in got] == [0, *ends[:-1]]


def test_reading_some_documents_leaves_other_frames_alone(spark, tmp_path):
    folder = f"{tmp_path}/tokens"
    files = token_files.write_tokens(table(spark, [(i, f"w{i} " * 50, "en") for i in range(40)]).coalesce(1), folder, TOKENIZER)
    for file in sorted(tmp_path.glob("tokens/*.zst")):
        with open(file, "r+b") as f:  # damage the first frame of every file
            f.seek(15)
            f.write(b"\xff\xff\xff")
    firsts = {r.first_id for r in files.collect()}
    some = [i for i in range(40) if i not in firsts][:3]
    got = token_files.read_tokens(files, folder, [*some, 999]).collect()
    assert sorted(r.id for r in got) == some and all(len(r.ids) > 200 for r in got)
    with pytest.raises(Exception, match="damaged|[Dd]ecompress|ZstdError"):
        token_files.read_tokens(files, folder, [min(firsts)]).collect()


def test_any_zstandard_reader_unpacks_token_files(spark, tmp_path):
    import zstandard

    token_files.write_tokens(table(spark, [(1, "w1 w2", "en"), (2, "w3", "en")]).coalesce(1), f"{tmp_path}/tokens", TOKENIZER).collect()
    content = b"".join(zstandard.ZstdDecompressor().stream_reader(open(file, "rb"), read_across_frames=True).read()
                       for file in sorted(tmp_path.glob("tokens/*.zst")))
    assert np.frombuffer(content, "<u2").tolist().count(1) == 2


def test_no_documents_give_no_token_files(spark, tmp_path):
    files = token_files.write_tokens(table(spark, []), f"{tmp_path}/tokens", TOKENIZER)
    assert files.count() == 0 and token_files.read_tokens(files, f"{tmp_path}/tokens").count() == 0


# ---------------------------------------------------------------- filter audit

def test_filter_overlap_matches_removing_one_filter_at_a_time(spark, rows, tmp_path):
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 300, 3)] + [(3, 0, 1), (None, 1, 1)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    first: dict = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    docs = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i}.items() if fails}
        own = [x for x in labels if i is not None and x[0] == i]
        docs.append((lang or "", failed, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    want = {}
    for part in {d[0] for d in docs}:
        inside, total = [d for d in docs if d[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                total[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in inside) - len(gone), sum(d[1] == {f} for d in inside),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    got = reports.filter_overlap(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == want


def test_fair_shares_average_over_all_orders():
    rng = random.Random(9)
    for size in range(1, 5):
        failed = [rng.randrange(1 << size) for _ in range(50)]
        removed = [sum(1 for f in failed if f & coalition) for coalition in range(1 << size)]
        shares = [0] * size
        for order in permutations(range(size)):
            before = 0
            for i in order:
                shares[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [s * math.factorial(size) for s in filter_audit.fair_shares(removed)] == shares


def test_audit_of_no_rows_or_too_many_filters(spark):
    rows = spark.createDataFrame([], "part string, A boolean")
    assert filter_audit.audit_filters(rows, "A", "part", []).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(rows, "ABCDEFGH", "part", [])
