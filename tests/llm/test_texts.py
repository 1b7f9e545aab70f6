"""Fingerprints, language, quality, toxicity and pseudonyms on small made-up texts."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from ridelake.llm import fingerprints, language, pii, quality, toxicity

SCHEMA = "doc_id long, text string"


def brute_winnow(text, gram, window):
    """Kept (position, gram) pairs by the plain definition, with the code's own hash order."""
    chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = fingerprints.gram_hashes(chars, gram)
    hashes = ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    kept = set()
    for start in range(max(1, len(hashes) - window + 1)):
        view = hashes[start:start + window]
        kept.add(start + max(i for i, h in enumerate(view) if h == view.min()))
    return sorted(kept)


@pytest.mark.parametrize("text", ["abcabcabcabcabcabc", "a" * 40, "the quick brown fox jumps över", "abcd"])
@pytest.mark.parametrize("window", [1, 4, 7])
def test_winnowing_keeps_rightmost_minimum_of_every_window(text, window):
    hashes, positions = fingerprints.winnow(text, 3, window)
    assert positions.tolist() == brute_winnow(text, 3, window)
    again = fingerprints.decode(fingerprints.encode(hashes, positions))
    assert again[0].tolist() == hashes.tolist() and again[1].tolist() == positions.tolist()


def test_shared_passage_is_always_found():
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(rng.choice(list("abcdef "), n))
    size = fingerprints.GRAM + fingerprints.WINDOW - 1
    for _ in range(20):
        passage = letters(size)
        one, two = (fingerprints.winnow(letters(90) + passage + letters(70))[0] for _ in range(2))
        assert set(one.tolist()) & set(two.tolist())


def test_fingerprint_versions_defines_odd_rows(spark):
    rows = [(1, "same text here", "same text here"), (2, None, ""), (3, "", "x"), (4, None, None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    got = {r["id"]: r for r in fingerprints.fingerprint_versions(df, ["id"], ["a", "b"]).collect()}
    assert [got[i]["b_likeness"] for i in (1, 2, 3, 4)] == [1.0, 1.0, 0.0, 1.0]
    assert got[1]["a_fingerprint"] == got[1]["b_fingerprint"] and got[2]["a_fingerprint"] == ""
    assert fingerprints.fingerprint_versions(df.limit(0), ["id"], ["a", "b"]).count() == 0


def made_up(words, seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(words, n))


def test_languages_are_told_apart(spark):
    kinds = {"x": ["wald", "haus", "und", "ich", "schnee"], "y": ["forêt", "maison", "et", "je", "neige"]}
    rows = [(i, made_up(kinds[k], i, 30), k) for i, k in enumerate("xy" * 20)]
    odd = [(100, None, "x"), (101, "", None), (102, "12 !?", "y"), (103, "Haus und Wald", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").selectExpr(
        "*", "1 as lang_score", "'kept' as gram")
    found = language.identify(docs, language.learn_profiles(docs.filter("doc_id < 20")))
    got = {r["doc_id"]: r for r in found.collect()}
    assert all(got[i]["lang_pred"] == k for i, _, k in rows)
    assert [got[i]["lang_pred"] for i in (100, 101, 102, 103)] == ["und", "und", "und", "x"]
    assert all(0 <= r["lang_score"] <= 1 and r["gram"] == "kept" for r in got.values())


def test_every_labelled_text_counts(spark):
    letters = [chr(0x4E00 + i) for i in range(4000)]
    docs = spark.createDataFrame([(i, letter, "x") for i, letter in enumerate(letters)], "doc_id long, text string, lang string")
    assert set(map(ord, letters)) <= set(language.learn_profiles(docs, 20_000)["x"].tolist())
    scores = spark.createDataFrame([(i / 3000, "x", "x") for i in range(3001)] + [(0.0, None, "x"), (0.0, "x", "und")] * 4000,
                                   "lang_score double, lang string, lang_pred string")
    assert language.least_score(scores) == pytest.approx(0.5 / 3)


def test_language_without_examples(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert profiles == {}
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, profiles).collect()} == {1: None, 2: "und"}


def test_texts_in_no_known_language_are_dropped(spark):
    import corpus_pipeline
    kinds = {"x": ["wald", "haus", "und", "ich", "schnee"], "y": ["forêt", "maison", "et", "je", "neige"]}
    rows = [(i, made_up(kinds[k], i, 30), k) for i, k in enumerate("xy" * 20)]
    more = [(100, "река и камень", None), (101, "これは文章です", None), (102, "Haus", None), (103, "la maison", None)]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert got == {i: k for i, _, k in rows} | {102: "x", 103: "y"}
    alone = docs.filter("lang is null")  # without examples there is nothing to judge by
    assert corpus_pipeline.known_languages(spark, alone, "").count() == 4


def test_out_of_place_distance():
    own = language.ranked_grams("aab", 3)
    table = language.Profiles({"a": own[::-1].copy(), "b": own}, 3)
    assert table.identify("aab") == ("b", 1.0)


def test_quality_is_learned_without_trusted_negatives(spark):
    good = [made_up(["water", "stone", "light", "river", "green", "and", "the"], i, 40 + i % 9) for i in range(120)]
    bad = [f"{made_up(['BUY', 'NOW', 'WIN'], i, 30)} $$$ %%% $$$" for i in range(40)]
    texts = good + bad
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 160, 2)], "doc_id long, label int")
    model = quality.learn(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score(docs, model).collect()}
    right = [(got[i] >= 0.7) == (i < 120) for i in range(1, 160, 2)]  # rows without a label
    assert np.mean(right) >= 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality.learn(docs, none) is None
    assert [r["score"] for r in quality.score(docs, None).collect()] == [0.5] * 3
    assert quality.score(docs.limit(0), None).count() == 0


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    bounds, scores, turns = np.array([0, 3, 3, 8, 9]), rng.normal(size=9), rng.normal(size=(2, 2))
    want = []
    for a, b in zip(bounds, bounds[1:]):
        weight = np.zeros((b - a, 2))
        for tags in itertools.product((0, 1), repeat=b - a):
            total = np.exp(sum(scores[a + i] * t for i, t in enumerate(tags))
                           + sum(turns[x, y] for x, y in zip(tags, tags[1:])))
            for i, t in enumerate(tags):
                weight[i, t] += total
        want += list(weight[:, 1] / weight.sum(axis=1)) if b > a else []
    assert np.allclose(toxicity.marginals(scores, bounds, turns), want)


def test_marginals_of_long_chains_do_not_depend_on_the_cut():
    rng = np.random.default_rng(2)
    scores, turns = rng.normal(size=1000), rng.normal(size=(2, 2))
    whole = toxicity.marginals(scores, np.array([0, 1000]), turns)
    assert np.allclose(whole[:300], toxicity.marginals(scores[:700], np.array([0, 700]), turns)[:300])


def test_toxic_words_are_found_and_placed(spark):
    words = ["water", "stone", "light", "river", "green", "hill", "road"]
    texts = [made_up(words, i, 30) for i in range(90)]
    texts = [t + " Badword nasty " + t[:20] if i % 3 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    for i in range(60, 90):
        assert (got[i]["score"] >= 0.7) == (i % 3 == 0)
        assert [texts[i][s["start"]:s["end"]] for s in got[i]["spans"]] == ["Badword nasty"] * (i % 3 == 0)
    assert got[900]["score"] == got[901]["score"] < 0.5
    assert toxicity.learn(docs, labels.filter("label = 0")) is None
    assert toxicity.score(docs, None).agg({"score": "max"}).first()[0] == 0.0


# Made-up personal data for the test.
PRIVATE_TEXTS = {
    1: "card 4111 1111 1111 1111, then 4111111111111111.",
    2: "call +1 (017) 555-7713 or mail An.Na@mail.example.com!",
    3: "born 1987-02-28, seen from 10.0.200.3, not on 2024-02-30, v 1.2.3",
    4: "token 04dbebab91ab85687d33eeaaf9ac699e1188f962 and 123-45-6789",
    5: "nothing here but 12 apples", 6: None, 7: "",
}


def test_pseudonyms_keep_format_and_stay_linked(spark):
    docs = spark.createDataFrame(list(PRIVATE_TEXTS.items()), SCHEMA).selectExpr("*", "doc_id as key")
    got = {r["doc_id"]: r["text"] for r in pii.pseudonymize(docs, "k").collect()}
    again = {r["doc_id"]: r["text"] for r in pii.pseudonymize(docs, "other").collect()}
    for i in (5, 6, 7):
        assert got[i] == PRIVATE_TEXTS[i]
    for i in (1, 2, 3, 4):
        assert got[i] != PRIVATE_TEXTS[i] and got[i] != again[i]
    spaced, plain = re.findall(r"\d[\d ]{14,}\d", got[1])
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    digits = [int(d) for d in plain[::-1]]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} or mail [a-z]{12}@mail.example.com!", got[2])
    assert re.fullmatch(r"born (19|20)\d\d-\d\d-\d\d, seen from (\d{1,3}\.){3}\d{1,3}, not on 2024-02-30, v 1.2.3", got[3])
    assert re.fullmatch(r"token [0-9a-f]{40} and \d{3}-\d{2}-\d{4}", got[4])


def test_cards_end_where_a_number_beside_them_starts(spark):
    # Made-up card and addresses for the test.
    card = "4845168114407329"
    texts = [card, f"pay {card} 97.51.17.173", f"97.51.17.173 {card}", f"{card} 12 times", f"item 12 {card}",
             "4845 1681 1440 7329 97.51.17.173", "4845-1681-1440-7329 12 times", "12 4845 1681 1440 7329"]
    docs = spark.createDataFrame([*enumerate(texts), (90, "97.51.17.173")], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in pii.pseudonymize(docs, "k").collect()}
    other, address = got[0], got[90]
    assert other != card and address != "97.51.17.173"
    for i, text in enumerate(texts):
        want = text.replace(card, other).replace("97.51.17.173", address)
        for gap in " -":
            want = want.replace(gap.join(re.findall("....", card)), gap.join(re.findall("....", other)))
        assert got[i] == want


def test_only_valid_card_numbers_are_replaced(spark):
    # Made-up numbers for the test; those in ``plain`` have a wrong check digit.
    plain = ["order 9807915762804490", "at 1700000000001 ms", "1234 5678 9012 3456 and 3782-822463-10006",
             "1234 5678 9012 3456 1.2.3"]
    row, long = "4845 1681 1440 7329", "6212 3456 7890 0000 003"
    rows = [row, f"2025 {row}", f"{row} 123", f"{row} 2025", f"{row} {row}", f"1111 {row} 2025 {row} 123"]
    docs = spark.createDataFrame([*enumerate(plain + rows), (90, long), (91, f"{row} 2024-02-28"),
                                  (92, "2024-02-28"), (93, "3782-822463-10005")], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in pii.pseudonymize(docs, "k").collect()}
    assert [got[i] for i in range(len(plain))] == plain
    other = got[len(plain)]
    assert other != row
    assert [got[len(plain) + i] for i in range(len(rows))] == [text.replace(row, other) for text in rows]
    assert got[90] != long and re.fullmatch(r"(\d{4} ){4}\d{3}", got[90])
    assert got[91] == f"{other} {got[92]}" and got[92] != "2024-02-28"
    assert re.fullmatch(r"\d{4}-\d{6}-\d{5}", got[93]) and got[93] != "3782-822463-10005"


def test_only_valid_social_security_numbers_are_replaced(spark):
    # Made-up numbers for the test.
    plain = ["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"]
    valid = [f"{area:03d}-{group:02d}-{serial:04d}" for area in (1, 665, 667, 899) for group in (1, 99)
             for serial in (1, 77, 9999)] + [f"123-45-{i:04d}" for i in range(1, 400)]
    docs = spark.createDataFrame([*enumerate(plain + valid)], SCHEMA)
    got = [r["text"] for r in pii.pseudonymize(docs, "k").orderBy("doc_id").collect()]
    assert got[:len(plain)] == plain
    others = got[len(plain):]
    assert len(set(others)) == len(valid) and sum(a == b for a, b in zip(valid, others)) <= 1
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", other) for other in others)


def test_feistel_is_a_permutation(spark):
    from pyspark.sql import functions as F
    mixed = spark.range(7 * 11).select(pii.feistel(F.col("id"), F.lit(7), F.lit(11), "k").alias("x"))
    assert sorted(r["x"] for r in mixed.collect()) == list(range(77))


@pytest.fixture(scope="module")
def tagger(spark):
    """Made-up offences in otherwise random words; the labels' own table has other columns too."""
    rng = np.random.default_rng(21)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(300)]
    rows = []
    for i in range(300):
        text = rng.choice(words, 30).tolist()
        if i % 3 == 0:
            text[int(rng.integers(30))] = ["badword", "vileword"][i % 2]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return toxicity.learn(docs.selectExpr("doc_id", "text", "'x' as label", "1 as words"), docs.select("doc_id", "label"))


def test_toxic_spans_point_into_the_original_text(spark, tagger):
    text = "İİİ Badword waax"
    row, = toxicity.score(spark.createDataFrame([(1, text)], SCHEMA), tagger).collect()
    assert [text[s["start"]:s["end"]] for s in row["spans"]] == ["Badword"]


def test_toxicity_does_not_depend_on_the_next_text(tagger):
    import pyarrow as pa
    texts = ["waax vil", "eword waax", "wbbx bad", "word", "", "vile"]
    together = [f for _, words, prefixes, bounds in toxicity.features(pa.array(texts))
                for a, b in zip(bounds, bounds[1:]) for f in [(words[a:b].tolist(), prefixes[a:b].tolist())]]
    alone = [(words.tolist(), prefixes.tolist()) for text in texts
             for _, words, prefixes, _ in toxicity.features(pa.array([text]))]
    assert together == alone


def test_quality_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], SCHEMA)
    labels = spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, label int")
    assert quality.learn(docs, labels) is None and quality.learn(docs.limit(0), labels) is None
    assert {r["score"] for r in quality.score(docs, None).collect()} == {0.5}


def test_risk_and_slope_equal_plain_loops():
    rng = np.random.default_rng(22)
    p, u = rng.integers(0, 2, (20, 4)).astype(float), rng.integers(0, 2, (30, 4)).astype(float)
    below = 0
    for _ in range(20):
        w, prior = rng.normal(size=4) * 2, rng.uniform(0.2, 0.9)

        def risks(w):
            good = lambda x: 1 / (1 + np.exp(-sum(a * b for a, b in zip(x, w))))
            positive = sum(-prior * np.log(good(x)) for x in p) / len(p)
            negative = sum(-np.log(1 - good(x)) for x in u) / len(u) - prior * sum(-np.log(1 - good(x)) for x in p) / len(p)
            return positive, negative

        found, slope = quality.risk(w, p, u, prior)
        assert np.allclose(found, risks(w))
        below += found[1] < 0
        goal = (lambda w: -risks(w)[1]) if found[1] < 0 else lambda w: sum(risks(w))
        steps = np.eye(4) * 1e-6
        assert np.allclose(slope, [(goal(w + s) - goal(w - s)) / 2e-6 for s in steps], atol=1e-5)
    assert 0 < below < 20


def test_class_prior_is_estimated_without_negatives():
    rng = np.random.default_rng(8)
    for share in (0.2, 0.6, 0.9):
        positives, others = rng.beta(6, 2, 4000), rng.beta(2, 6, 4000)
        unlabelled = np.where(rng.random(4000) < share, rng.beta(6, 2, 4000), others)
        assert abs(quality.class_prior(positives, unlabelled) - share) < 0.06
    assert quality.class_prior(np.array([0.5]), np.array([0.5])) == 1
    assert 0 < quality.class_prior(np.array([0.9]), np.array([0.1])) <= 0.5
