"""Common phrases on small made-up texts, against counting every run of words."""

from __future__ import annotations

import collections
import re

import numpy as np

from ridelake.llm import phrases


def counted(rows, longest, least, top, inside_percent):
    """The definition in plain loops over (text, lang) rows."""
    runs = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                runs[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in runs.items():
        total = sum(n for run, n in f.items() if len(run) == 1)
        candidates = {run: a for run, a in f.items() if len(run) > 1 and a >= least}
        around = collections.Counter()
        for run, a in candidates.items():
            for n in range(2, len(run)):
                for i in range(len(run) - n + 1):
                    around[run[i:i + n]] = max(around[run[i:i + n]], a)
        ranked = []
        for run, a in candidates.items():
            if 100 * around[run] < inside_percent * a:
                score, k = min((2_000_000 * a // (f[run[:k]] + f[run[k:]]), k) for k in range(1, len(run)))
                ranked.append((-score, -a, " ".join(run).encode(), f[run[:k]], f[run[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_equals_counting_all_runs(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 700)
    monkeypatch.setattr(phrases, "WORDS_HELD", 50)
    monkeypatch.setattr(phrases, "TABLE_BITS", 1 << 10)
    rng = np.random.default_rng(5)
    vocabulary = [*"abcdefghij", "été", "漢字", "Übung", "\x1c", *[f"rare{i}" for i in range(300)]]
    chance = 1 / np.arange(2, len(vocabulary) + 2)
    ends = [" ", " ", " ", "  ", "\t", ", ", "! ", "\n", ".", " - "]
    rows = []
    for i in range(400):
        made = []
        for word in rng.choice(vocabulary, int(rng.integers(0, 60)), p=chance / chance.sum()):
            made += [word, ends[rng.integers(len(ends))]]
            if rng.random() < 0.1:
                made += ["Once upon a time", " "]
        rows.append(("".join(made), ["en", "de", None, "und"][i % 4]))
    rows += [(None, "en"), ("", "fr"), ("a b", "it"), ("x y " * 3000, "en"), (" ".join("b" * 5000 + "c"), None)] + [rows[3]] * 9
    df = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as id", "2 as w1", "3 as word").repartition(4)
    got = phrases.common_phrases(df, least=8, top=40)
    assert sorted(tuple(r)[:8] for r in got.collect()) == counted(rows, 4, 8, 40, 80)
    assert phrases.common_phrases(df.limit(0)).count() == 0


def test_longest_phrases_that_cannot_rank_are_not_counted(spark, monkeypatch):
    held = {}

    def recorded(docs, count, marked, inner=phrases.phrase_counts):
        held[count] = inner(docs, count, marked)
        return held[count]

    monkeypatch.setattr(phrases, "phrase_counts", recorded)
    loose = " ".join(np.random.default_rng(3).choice(["a", "b", "c"], 3000))
    rows = [(f"p{i} q{i} r{i} s{i}", "en") for i in range(6)] * 20 + [(loose, "en")]
    found = phrases.common_phrases(spark.createDataFrame(rows, "text string, lang string"), least=8, top=5)
    assert sorted(tuple(r)[:8] for r in found.collect()) == counted(rows, 4, 8, 5, 80)
    assert (held[3].count(), held[4].count()) == (2 * 6 + 3 ** 3, 6)


def counted_lengths(monkeypatch):
    """The phrase counts of every length, in the order in which they are made."""
    held = []

    def recorded(docs, count, marked, inner=phrases.phrase_counts):
        held.append((count, inner(docs, count, marked)))
        return held[-1][1]

    monkeypatch.setattr(phrases, "phrase_counts", recorded)
    return held


def test_phrases_of_common_pairs_that_cannot_rank_are_not_counted(spark, monkeypatch):
    held = counted_lengths(monkeypatch)
    loose = " ".join(np.random.default_rng(3).choice(list("abcdefghijkl"), 30000))
    rows = [(f"p{i} q{i} r{i} s{i}", "en") for i in range(6)] * 20 + [(loose, "en")]
    found = phrases.common_phrases(spark.createDataFrame(rows, "text string, lang string"), least=8, top=5)
    assert sorted(tuple(r)[:8] for r in found.collect()) == counted(rows, 4, 8, 5, 80)
    assert [(count, df.count()) for count, df in held] == [(2, 3 * 6 + 12 ** 2), (3, 2 * 6), (4, 6)]


def test_best_pairs_that_longer_phrases_replace(spark, monkeypatch):
    held = counted_lengths(monkeypatch)
    loose = " ".join(np.random.default_rng(3).choice(list("abcdefghijkl"), 30000))
    # Each of the best pairs always follows the very common "a", so that weak phrases of three words stand in for them.
    rows = [(f"a p{i} q{i}", "en") for i in range(6)] * 20 + [(loose, "en"), ("u v w x. " * 9, "de")]
    found = phrases.common_phrases(spark.createDataFrame(rows, "text string, lang string"), least=8, top=5)
    assert sorted(tuple(r)[:8] for r in found.collect()) == counted(rows, 4, 8, 5, 80)
    assert [count for count, _ in held] == [2, 3, 3, 4]


def test_phrases_of_up_to_five_words(spark):
    rng = np.random.default_rng(8)
    rows = [(" ".join(rng.choice(list("abcdefghijkl"), 4000)), "en")]
    rows += [(f"a p{i} b q{i} c r{i % 3} d", "en") for i in range(12) for _ in range(10 + i)]
    df = spark.createDataFrame(rows, "text string, lang string")
    for longest in (2, 3, 5):
        found = phrases.common_phrases(df, longest, least=8, top=10)
        assert sorted(tuple(r)[:8] for r in found.collect()) == counted(rows, longest, 8, 10, 80)


def test_extensions(spark):
    df = spark.createDataFrame([("a b c. a b d. a b. x a b. a b. a b", "en")] * 5, "text string, lang string")
    found = {r["phrase"]: r for r in phrases.common_phrases(df, least=5).collect()}
    assert (found["a b"]["left_extensions"], found["a b"]["right_extensions"]) == (1, 2)
