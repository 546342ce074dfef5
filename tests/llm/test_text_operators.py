"""Text operators against brute force, round trips and held-out accuracy.

All texts, conversations and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from etlforge.llm import chat, katz, language_model, mixing, near_duplicates, packing, quality_model, quality_rules, tokens, topk, url_filter, word_tokens
from etlforge.llm.near_duplicates import near_duplicate_groups, shingle_levels, shingle_sets

TOKENIZER = "word_bpe_49k.json"
DOCS = "doc_id long, text string, source string, score double, row string, kept string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["the", "of", "and", "to", "in", "is", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))])
                    for _ in range(words))


def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, 0.5, "x", "y") for i, t, s in rows], DOCS).repartition(3)


def test_token_hashes_stand_for_lower_cased_words():
    rng = random.Random(1)
    texts = [None, "", " \t", "A a\x0bB", "é É", "x" * 300_000 + " y"] + [
        "".join(rng.choice("aB c\n.é") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    hashes, bounds = tokens.hash_tokens(pa.array(texts), tokens.words_only())
    known: dict = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        assert len(words) == bounds[i + 1] - bounds[i]
        for word, value in zip(words, hashes[bounds[i]:].tolist()):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_shingles_of_all_texts_are_counted(spark):
    texts = [(i, f"one passage in every text {i} {i} {i}") for i in range(3000)]
    levels = shingle_levels(spark.createDataFrame(texts, "id long, text string").repartition(7), 4)
    shared, = shingle_sets(pa.array(["one passage in every"]), 4)
    alone, = shingle_sets(pa.array(["2999 2999 2999"]), 4)
    assert levels[shared >> np.uint64(41)].tolist() == [46]  # 4 * log2(3000), rounded down
    assert levels[alone >> np.uint64(41)].tolist() == [0]
    assert np.count_nonzero(levels) == 2


def test_counting_shingles_sends_counts_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 1 << 22)
    texts = spark.createDataFrame([(" ".join(f"w{i}x{j}" for j in range(300)),) for i in range(200)], "text string").repartition(2)
    sent, send = [], type(texts).repartition
    monkeypatch.setattr(type(texts), "repartition", lambda table, *keys: sent.append(table) or send(table, *keys))
    shingle_levels(texts, 4)
    assert sent[0].count() <= 2 * 2  # blocks by tasks, for 59,400 shingles


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    rows, texts = [], [prose(rng, n) for n in (60, 90, 200)]
    for i in range(160):  # copies of three texts with 0 to 4 words changed
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words), "a"))
    rows += [(200 + i, prose(rng, 50), "b") for i in range(30)]
    rows += [(300, None, "c"), (301, "", "c"), (302, "one two", "c"), (303, "One  two", "c"), (None, "one two", "c"), (302, "one two", "c")]
    got = near_duplicate_groups(docs(spark, rows), width=4).collect()
    sets, group = {}, {}
    for i, text, _ in rows:
        if i is not None:
            words = (text or "").lower().split()
            sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
            group[i] = i
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(got) == len(rows)
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.kept, row.n_shingles) == (group[row.doc_id], group[row.doc_id] == row.doc_id, len(sets[row.doc_id]))


def test_copies_among_pages_of_one_template_are_all_found(spark):
    rng = random.Random(11)
    frame, rows = prose(rng, 100), []
    for i in range(400):  # made-up pages, each with a copy that differs in some words of its own part
        own = [f"p{i}x{j}" for j in range(16)]
        changed = [f"c{i}x{j}" if j < 9 else word for j, word in enumerate(own)]
        rows += [(2 * i, f"{frame} {' '.join(own)}", "a"), (2 * i + 1, f"{frame} {' '.join(changed)}", "a")]
    sets = [{tuple(words[j:j + 4]) for j in range(len(words) - 3)} for words in (text.split() for _, text, _ in rows)]
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    assert all(alike(i, i + 1) for i in range(0, 800, 2)) and not any(alike(0, i) for i in range(2, 800))
    got = near_duplicate_groups(docs(spark, rows), width=4).collect()
    assert all(row.component_id == row.doc_id // 2 * 2 for row in got) and len(got) == 800


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    rng = random.Random(13)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a, "a"), (1, a, "a"), (2, b, "a"), (3, b, "a"), (3, c, "a"), (None, d, "a"), (None, d, "a"), (None, None, "a")]
    docs(spark, rows).write.parquet(str(tmp_path / "documents"))
    got = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(str(tmp_path / "documents")), "")
    assert sorted(r.text or "" for r in got.collect()) == sorted(["", a, b, c, d])


def test_words_skip_the_pattern_and_keep_their_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng, known = random.Random(5), word_tokens.WordTokens(path)
    # Made-up strings of letters, signs and pieces of special names
    texts = ["", "a", "Ünï-cödé 12ab!!", "<|endoftext|>x"] + ["".join(
        rng.choice("aAzZ09'.,;<|>&éÉßÿ×÷µªİſ\u0301K \n\t_-#~`^") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    assert known.knows_plain
    for text, ids in zip(texts, known.of(texts), strict=True):
        assert np.frombuffer(ids, f"<u{known.width}").tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_few_words_stay_in_memory(monkeypatch):
    monkeypatch.setattr(word_tokens, "CACHED_WORDS", 2000)
    known = word_tokens.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    texts = [" ".join(f"w{i}x{j}" for j in range(50)) for i in range(1000)]
    assert max(len(known) for _ in known.of(texts)) <= 2000 + 100 * 50


def test_packed_sequences_give_every_document_back(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(1, 80)), "a") for i in range(200)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "it's <|endoftext|> x9! É\u0301\u00a0b\x1cc", "a"), (903, prose(rng, 500), "a"), (1, rows[1][1], "a")]
    pieces = packing.pack_documents(docs(spark, rows), TOKENIZER, capacity=64, open_bins=8).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == 64 * p.piece
        found[p.doc_id][p.piece] = ids
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        whole = [x for piece in sorted(found[i]) for x in found[i][piece]]
        assert whole == [*model.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_quality_model_tells_prose_from_symbols(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 60) if i % 2 else " | ".join(prose(rng, 30).split()), "a") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (250, None)], "doc_id long, quality int")
    table = docs(spark, [*rows, (999, None, "a")])
    model = quality_model.fit_quality(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", model.score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bool(i % 2) for i in range(200, 300)) and 0 <= scores[999] <= 1
    nothing = quality_model.fit_quality(table, labels.limit(0))
    assert table.select(nothing.score(F.col("text")).alias("s")).distinct().collect()[0].s == 0.5


def test_rules_count_what_python_counts(spark):
    rng = random.Random(5)
    lines = [prose(rng, 12) for _ in range(6)]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) + rng.choice(["", " # x", "\n \n"]), "a") for i in range(80)]
    rows += [(100, None, "a"), (101, "", "a"), (102, "| " * 400, "a"), (103, prose(rng, 400), "a")]
    rows += [(104, " ".join(rng.choice(["и", "слово", "книга", "дом", "вода"]) + rng.choice("абвгд") for _ in range(600)), "a")]
    for r in quality_rules.judge_texts(docs(spark, rows)).select("row.*", *quality_rules.MEASURES, "base_failed", F.col("kept").alias("verdict")).collect():
        words = (r.text or "").encode().split()
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i:i + 8])].append(i)
        repeated = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(8)}
        real = [line for line in (r.text or "").split("\n") if line.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(real) - len(set(real)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert r.doc_id not in (100, 101, 102) or not r.verdict
        assert r.doc_id not in (103, 104) or r.verdict
        assert (r.word_chars, r.n_symbols) == (sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in r.text or ""))


def test_language_network_on_unseen_texts(spark):
    rng = random.Random(6)
    parts = {"xx": ["ka", "to", "mi", "zu"], "yy": ["sch", "ung", "er", "ein"]}
    rows = [(i, " ".join("".join(rng.choices(parts[s], k=3)) for _ in range(20)), s) for i in range(400) for s in [("xx", "yy")[i % 2]]]
    table = docs(spark, [*rows, (900, None, "xx"), (901, "123 !", "yy"), (902, "ka", None)])
    model = language_model.fit_languages(table.where("doc_id < 200"), lang_col="source")
    got = {r.doc_id: r.f for r in table.select("doc_id", model.detect(F.col("text")).alias("f")).collect()}
    assert np.mean([got[i].lang == s for i, _, s in rows[200:]]) > 0.97
    # Every text opens with the same long header; only what follows tells the languages apart.
    headed = table.withColumn("text", F.concat(F.lit("header 0123 " * 200), F.repeat(F.col("text"), 40)))
    model = language_model.fit_languages(headed.where("doc_id < 200"), lang_col="source")
    late = {r.doc_id: r.f for r in headed.select("doc_id", model.detect(F.col("text")).alias("f")).collect()}
    assert np.mean([late[i].lang == s for i, _, s in rows[200:]]) > 0.97
    assert got[900].lang == got[901].lang == "und"


def test_mixing_reads_every_source_to_its_weight(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 20), "big" if i % 10 else "small") for i in range(3000)]
    got = mixing.mix_sources(docs(spark, rows), max_repeats=1.5)
    assert got.select("row.doc_id").distinct().count() == len(rows)
    counts = {r.source: r.n for r in got.groupBy("row.source").agg(F.count("*").alias("n")).collect()}
    assert counts["big"] >= 2700 and 1.4 < counts["small"] / 300 < 1.6
    assert abs(mixing.entropy(mixing.tempered([0.9, 0.1], mixing.choose_exponent([0.9, 0.1], 0.8, None))) - 0.8) < 1e-6
    assert mixing.mix_sources(docs(spark, rows).limit(0)).count() == 0
    assert mixing.mix_sources(docs(spark, [(1, None, None), (2, "a b", "x"), (2, "a b", "x")])).count() >= 3


def test_mixed_documents_are_written_in_mixed_order(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, prose(rng, 20), "big" if i < 900 else "small" if i < 990 else "tiny") for i in range(1000)]
    corpus_pipeline.mix(spark, docs(spark, rows), "").coalesce(1).write.parquet(str(tmp_path / "mixed"))
    got = spark.read.parquet(str(tmp_path / "mixed")).select("doc_id", "source").collect()
    first, again = got[:1000], got[1000:]
    assert len({r.doc_id for r in first}) == 1000 and again
    for source, n in (("small", 90), ("tiny", 10)):
        assert n / 4 < sum(r.source == source for r in first[:500]) < 3 * n / 4


def test_conversations_read_back_and_best_branch_wins(spark):
    tricky = "\\<|end|>\n<|assistant|>\n ok \\"
    rows = [("t", "a", None, "user", tricky, 0.0), ("t", "b", "a", "assistant", tricky, 0.9), ("t", "c", "a", "assistant", "worse", 0.1),
            ("t", "d", "b", None, None, None), ("u", "e", None, "assistant", "é🙂", None), ("v", "f", "missing", "user", "lost", 1.0)]
    trees = spark.createDataFrame(rows, "tree string, id string, parent string, role string, text string, score double")
    got = {r.tree: r for r in chat.format_reply_trees(trees).select(
        "tree", chat.turns_of(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("mask")).alias("learned")).collect()}
    assert set(got) == {"t", "u"} and got["u"].learned == "é🙂"
    assert [tuple(x) for x in got["t"].turns] == [("user", tricky), ("assistant", tricky), ("", "")]
    assert got["t"].learned == tricky


def test_one_conversation_of_many_turns(spark):
    turns = spark.range(3000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('t', id) AS text")
    row = chat.format_reply_trees(chat.chain_turns(turns)).select(
        chat.turns_of(F.col("formatted")).alias("turns"), F.size("mask").alias("learned")).collect()
    assert [t.text for t in row[0].turns] == [f"t{i}" for i in range(3000)] and row[0].learned == 1500 and len(row) == 1


def test_reply_paths_match_a_walk_up(spark):
    rng = random.Random(14)
    parent = {i: rng.randrange(i) if i > 3 and rng.random() > 0.05 else None for i in range(150)}
    parent |= {200: 201, 201: 200, 202: 200, 203: 999, 204: 203}  # a cycle, and a missing parent
    leaves, want = set(parent) - set(parent.values()), set()
    for leaf in leaves:
        path, at = [], leaf
        while at in parent and at not in path:
            path.append(at)
            at = parent[at]
        if at is None:
            want |= {(leaf, message, above) for above, message in enumerate(path)}
    got = chat.reply_paths(spark.createDataFrame(list(parent.items()), "id long, parent long")).collect()
    assert sorted((r.leaf, r.id, r.above) for r in got) == sorted(want)
    assert chat.reply_paths(spark.createDataFrame([], "id long, parent long")).count() == 0


@pytest.mark.parametrize("shard", [20_000, 40])
def test_top_matches_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD_BLOCK", shard)
    monkeypatch.setattr(topk, "QUERY_BLOCK", shard // 8)
    monkeypatch.setattr(topk, "TILE", 3)
    monkeypatch.setattr(topk, "FAN_IN", 3)
    rng = np.random.default_rng(8)
    vectors = {i: rng.integers(-3, 4, 6).astype(float).tolist() for i in range(500)}
    rows = [*vectors.items(), (600, None), (601, [1.0, None] + [0.0] * 4), (602, [float("nan")] * 6), (603, [float("inf")] * 6)]
    got = defaultdict(list)
    for r in topk.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 500, 50):
        scores = sorted((-int(1024 ** 2 * np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:10]
        assert got[q] == [(i, -s) for s, i in scores]


def test_katz_scores_match_a_plain_model(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 40), "a") for i in range(120)] + [
        (500, None, "a"), (501, "never seen", "a"), (502, "", "a"), (503, "The of " * 20_000, "a"), (504, "the of and", "a"), (505, "the of and", "a")]
    table = docs(spark, rows)
    model = katz.fit_katz(table.where("doc_id < 100"), passes=3)
    turn = lambda text: [*(text or "").lower().split(), "</s>"]
    pairs, alone = Counter(), Counter()
    for _, text, _ in rows[:100]:
        pairs.update(zip(["<s>", *turn(text)], turn(text)))
        alone.update(turn(text))
    total, discount = alone.total(), katz.good_turing(Counter(pairs.values()))
    unknown = sum(n == 1 for n in alone.values()) / total or 1 / total
    after = defaultdict(dict)
    for (context, word), n in pairs.items():
        after[context][word] = n

    def single(word):
        return alone[word] / total * (1 - unknown) if word in alone else unknown

    def chance(context, word):
        seen = after.get(context)
        if not seen:
            return single(word)
        kept = {w: n * discount.get(n, 1) for w, n in seen.items()}
        size = sum(seen.values()) if sum(kept.values()) < sum(seen.values()) else sum(kept.values()) + 0.5
        if word in seen:
            return kept[word] / size
        return (1 - sum(kept.values()) / size) / (1 - sum(map(single, seen))) * single(word)

    for context in ["<s>", "the", "of", rows[0][1].split()[3], "never"]:
        assert abs(sum(chance(context, w) for w in alone) + chance(context, "never") - 1) < 1e-9
    got = {r.doc_id: r for r in model.score(table, "doc_id", "text").collect()}
    assert len(got) == len(rows) and model.tokens == total
    for i, text, _ in rows:
        words = turn(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in alone for w in words))
        assert got[i].base_score == pytest.approx(sum(np.log10((alone[w] + 1) / (total + len(alone) + 1)) for w in words))
        assert got[i].score == pytest.approx(sum(np.log10(chance(c, w)) for c, w in zip(["<s>", *words], words)))


def test_word_pairs_are_single_numbers_that_give_their_words_back(spark):
    table = spark.createDataFrame([(1, "a b A b"), (2, "b a"), (3, None)], "id long, text string")
    rows = [r for part in range(3) for r in katz.word_pairs(table, part, 3).withColumn("word", katz.word_of()).collect()]
    a, b = tokens.hash_tokens(pa.array(["a b"]), tokens.words_only())[0].view(np.int64).tolist()
    end = int(katz.END)
    assert sorted((r.id, r.word, r.n) for r in rows) == sorted([
        (1, a, 1), (1, b, 2), (1, a, 1), (1, end, 1), (2, b, 1), (2, a, 1), (2, end, 1), (3, end, 1)])
    assert len({r.pair for r in rows}) == len({(r.context, r.word) for r in rows}) == 7


def test_katz_without_texts_to_learn_from(spark):
    table = docs(spark, [(1, "a b", "a"), (2, None, "a")])
    model = katz.fit_katz(table.limit(0), passes=2)
    got = {r.doc_id: r for r in model.score(table, "doc_id", "text").collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].score, got[2].n_tokens) == (3, 0, 0, 1)
    assert model.score(table.limit(0), "doc_id", "text").count() == 0


def test_urls_follow_the_longest_rule_then_the_models(spark):
    rng = random.Random(10)
    name = lambda kind: "".join(rng.choice("abcd" if kind else "wxyz") for _ in range(8))
    rows = [(i, f"https://{name(i % 2)}.{'good' if i % 2 else 'bad'}.test/p?q") for i in range(400)]
    rows += [(1000 + i, f"http://{name(i % 2)}.other.test/{name(i % 2)}") for i in range(100)]
    rows += [(2000, None), (2001, "no scheme"), (2002, "http://A.BAD.test/ok/1#x"), (2003, "http://bad.test")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, ["good.test/", "bad.test/ok/"], ["bad.test/"]).collect()}
    assert all(got[i].verdict == ("allow" if i % 2 else "block") for i in range(400))
    assert np.mean([got[1000 + i].verdict == ("allow" if i % 2 else "block") for i in range(100)]) > 0.9
    assert (got[2002].host, got[2002].path, got[2002].rule, got[2002].verdict) == ("a.bad.test", "/ok/1", "bad.test/ok/", "allow")
    assert got[2000].host == got[2001].path == "" and got[2000].verdict == "allow" and got[2003].rule is None
