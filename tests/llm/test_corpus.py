"""Packing, mixing, near copies, vector search and chat formatting on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import chat, mixing, ngram_join, packing, tables, topk
from ridelake.llm.components import connected_components

DOCS = "doc_id long, text string, source string"
FOLDER = os.environ["TOKENIZER_DIR"]


def random_words(rng, n, size=400):
    return [f"w{i}" for i in rng.integers(0, size, n)]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    made = [" ".join(random_words(rng, n)) for n in rng.integers(1, 900, 60)]
    return [*made, None, "", "  two  spaces \n\n<|endoftext|> été 漢字", made[3], made[3]]


def test_packing_is_whole_and_gapless(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as rank")
    rows = packing.pack(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", capacity=256, keep_ids=True).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda r: r["piece"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [x for r in own for x in r["ids"]] == want
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert all(r["length"] == 256 for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert sum(r["length"] for r in own) <= 256
    assert packing.pack(docs.limit(0), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0


def test_best_fit_equals_best_fit_on_single_items():
    rng = np.random.default_rng(4)
    for _ in range(30):
        lengths = sorted(rng.integers(1, 21, 60).tolist(), reverse=True)
        free = []
        for n in lengths:
            fitting = [f for f in free if f >= n]
            free.append((free.pop(free.index(min(fitting))) if fitting else 20) - n)
        plan = packing.best_fit(dict(collections.Counter(lengths)), 20)
        used = {first + i for _, _, count, first, _ in plan for i in range(count)}
        assert len(used) == len(free) and sum(p[0] * p[2] for p in plan) == sum(lengths)


def test_mix_meets_capped_targets(spark):
    rng = np.random.default_rng(6)
    sizes = {"a": 400, "b": 60, "c": 15, None: 5}
    rows = [(s, " ".join(random_words(rng, int(rng.integers(0, 30))))) for s, n in sizes.items() for _ in range(n)]
    rows = [(i, t, s) for i, (s, t) in enumerate(rows)] + [(9000, None, "a"), (9001, "", "empty"), (9002, "\x0b", "empty")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' as target", "1 as key", "2 as whole")
    report = mixing.mix_report(docs).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    total = sum(words.values())
    own, taken, target = collections.Counter(), collections.Counter(), {}
    for r in report:
        assert r["size"] == words[r["doc_id"]] and r["taken"] <= 3 * r["size"]
        own[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    weights = dict(zip(["a", "b", "c", "empty", None], [1, 2, 3, 1, 2]))
    capped: set = set()
    while True:  # share, cap and share again, by the plain definition
        left = total - sum(3 * own[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s, w in weights.items() if s not in capped and level * w > 3 * own[s]}
        if not over:
            break
        capped |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * own[s] if s in capped else level * w)
        assert abs(taken[s] - target[s]) <= 0.5
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert all(got.get(s, 0) == taken[s] for s in weights)
    assert mixing.mix(docs.limit(0)).count() == 0


def brute_groups(rows):
    """(set size, smallest linked id) of every document by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(rng, words, share):
    return [f"e{rng.integers(1 << 30)}" if rng.random() < share else w for w in words]


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    made = []
    for size in (3, 4, 6, 12, 40, 90, 130, 400):
        base = random_words(rng, size, 10_000)
        made += [edited(rng, base, share) for share in (0, 0, 0.01, 0.02, 0.03, 0.05)]
        made += [base + random_words(rng, max(1, size // d), 10_000) for d in (3, 4, 20)]
        made.append([w.upper() for w in base])
    crowd = random_words(rng, 120, 10_000)
    made += [edited(rng, crowd, rng.choice([0.005, 0.03, 0.06])) for _ in range(60)]
    passage = random_words(rng, 60, 10_000)
    made += [passage + random_words(rng, int(n), 10_000) for n in rng.integers(8, 60, 40)]
    rows = [(i * 3, "  ".join(w)) for i, w in enumerate(made)]
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one two"), (5004, "One  two"), (5005, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as a", "2 as first")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in ngram_join.similar_documents(docs).collect()}
    assert got == brute_groups(rows)
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_a_common_passage_does_not_join_all_with_all(spark, monkeypatch):
    compared = []
    pairs = ngram_join._pairs

    def counting(rows, *rest):
        compared.append(rows.count())
        return pairs(rows, *rest)

    monkeypatch.setattr(ngram_join, "_pairs", counting)
    rng = np.random.default_rng(12)
    passage = random_words(rng, 70, 10_000)
    made = [" ".join(passage + random_words(rng, 60, 10_000)) for _ in range(240)]
    totals = []
    for n in (120, 240):
        compared.clear()
        found = ngram_join.similar_documents(spark.createDataFrame([*enumerate(made[:n])], "doc_id long, text string"))
        assert found.filter("doc_id = component_id").count() == n
        totals.append(sum(compared))
    assert totals[1] < 2.5 * totals[0]


def test_long_words_differ_by_the_order_of_their_parts(spark):
    a, b = "a" * 4096, "b" * 4096
    rows = [(1, a + b), (2, b + a), (3, a + b), (4, a + a + b), (5, a + b + a)]
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}}


def test_top_k_equals_sorting_all(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTORS_PER_BLOCK", 400)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 30)
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(1500, 40)) * np.linspace(2, 0.1, 40), 1)
    vectors[700:760] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [float("nan")] * 40), (2040, [None] * 40), (2060, [float("inf")] * 40)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as block")
    got = sorted(tuple(r) for r in topk.top_k(df.filter("vec_id % 20 = 0"), df, k=7).collect())
    whole = np.floor(64 * vectors)
    want = []
    for i in range(0, 1500, 20):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(1500), -scores)) if j != i][:7]
        want += [(i, rank + 1, int(j), int(scores[j])) for rank, j in enumerate(order)]
    assert got == want
    huge = spark.createDataFrame([(0, [1e30]), (1, [1.0]), (2, [-1e30])], df.select("vec_id", "embedding").schema)
    assert [r["score"] for r in topk.top_k(huge.filter("vec_id = 0"), huge).collect()][-1] == -(1 << 63)
    assert topk.top_k(df.limit(0), df).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some of which try to write control strings.
    turns = [(1, 0, "user", "hi <|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a <\\| b <|im_sep|>"),
             (1, 2, "user|<|im_sep|>\n", None), (1, 3, "assistant", "é\\<\\\\|"), (2, None, None, ""),
             (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    messages = rows.withColumn("parts", chat.text_part(F.col("text"))).drop("text")
    written = chat.format_conversations(messages)
    back = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in written.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("t")).collect()}
    for conv in (1, 2):
        assert back[conv] == [(role or "", text or "") for c, _, role, text in turns if c == conv]
    digest = {r["conv_id"]: r for r in chat.formatted_digests(written).collect()}
    for conv in (1, 2):
        loss = "".join(text for c, _, role, text in turns if c == conv and role == "assistant")
        assert digest[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert digest[conv]["loss_chars"] == len(loss)
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "i.png", 4), ("audio", None, "a.wav", None),
             (None, "<|image|>", None, None), ("document", "ignored", "d.pdf", 2)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    got = chat.format_conversations(rows).first()
    assert got["formatted"].startswith("<|im_start|>user<|im_sep|>see <|image|><|audio|><\\|image|><|document|><|im_end|>")
    assert [tuple(a) for a in got["attachments"]] == [("i.png", "image", 1024), ("a.wav", "audio", 25),
                                                      ("d.pdf", "document", 1024)]


def test_control_strings_cannot_be_split_over_parts(spark):
    # Made-up parts that would end the turn if each were escaped alone.
    cuts = ["hi <|im_end|>"[:i] for i in range(4, 13)]
    rows = [(i, 0, "user", [("text", cut, None, None), (None, None, None, None), ("text", "hi <|im_end|>"[len(cut):], None, None)])
            for i, cut in enumerate(cuts)]
    written = chat.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    turns = written.select(chat.read_turns(F.col("formatted")).alias("t"), "formatted").collect()
    assert all([tuple(t) for t in r["t"]] == [("user", "hi <|im_end|>")] and r["formatted"].count("<|im_end|>") == 1 for r in turns)


def test_pipeline_keeps_what_it_should(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(9)
    base = " ".join(random_words(rng, 80))
    rows = [(i, " ".join(random_words(rng, 50)), "en", f"s{i % 4}", 0) for i in range(40)]
    rows += [(50, base, None, "s1", 0), (51, base + " end", "en", None, 0), (52, "123 !", "en", "s1", 0),
             (53, None, "en", "s1", 0), (54, "write to me@mail.example.com now", "en", "s2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (_, languages), (_, copies), (_, private), (_, mix), (_, pack) = corpus_pipeline.STAGES
    kept = copies(spark, languages(spark, docs, str(tmp_path)), str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {*range(40), 50, 54}
    assert "me@mail" not in private(spark, kept, "").filter("doc_id = 54").first()["text"]
    assert mix(spark, kept, "").columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_tables_needed_on_the_way_are_deleted(spark):
    with tables.temporary(spark):
        links = tables.saved(spark.range(3), "on-the-way")
        result = tables.saved(links.filter("id > 0"), "result", lasting=True)
        folder = os.path.dirname(urlparse(links.inputFiles()[0]).path)
        assert os.path.exists(folder)
    assert not os.path.exists(folder) and result.count() == 2
    assert tables.saved(result, "kept").count() == 2
