"""Common phrases of each language by word indexes with backward search.

Each task takes its texts in shards of about ``SHARD_WORDS`` words and builds a full-text index
(an FM-index) of each over word ids: the words' suffixes in order, each with the word before
it. All places of a phrase are one interval of that order, and its length is the phrase's
count. Sorting the rows by the word before them leads from the intervals of all phrases at
once to those of the phrases that are one word longer on the left; longer phrases on the right
are intervals within. A phrase is followed up only while both the phrase without its first
word and the one without its last word are. Counts are summed over all shards.

Phrases are counted length by length. A phrase can't be more frequent than its parts, so the
frequent ones of a length are marked in a bit table of fixed size, by hash, and the next round
leaves out what contains an unmarked part. The table only saves work: with more phrases than
bits it leaves out less, and what is counted stays exact.

The pairs of words tell what score the ranking of a language likely reaches. Of the longer
phrases only those are counted that can reach it, are the start or end of one that can, or hold
a shorter one that does. Before the longest phrases are counted, the scores of the shorter ones
prove a score that the ranking surely reaches. Where it is lower than the likely one, the
phrases between are counted again by the proven score, so the ranking is exact.

Words are told apart by 64-bit hashes that include the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.tables import saved
from ridelake.llm.words import byte_values, mixed, text_chunks, word_hashes

SHARD_WORDS = 1 << 20
TABLE_BITS = 1 << 26
WORDS_HELD = 200_000
SALTS = 64
# The ranking likely reaches this part of the score that its many best pairs reach.
LIKELY_PART = 4

_BREAKS = b".,;:!?\n\v\f\r"
_VALUES = byte_values(b" \t" + _BREAKS)
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_TURN = 7

SCORE = "(cast(a AS decimal(20, 0)) * 2000000) div (cast({l} AS decimal(20, 0)) + {r})"


def language_word_ids(languages: pa.Array, texts: pa.Array) -> Iterator[tuple]:
    """(text, starts, ids, rows, opens) of runs of texts: every word's place and id, the row
    it is from, and whether a piece opens with it."""
    names = languages.to_pylist()
    marks = {name: np.frombuffer(hashlib.blake2b((name or "").encode(), digest_size=8).digest(), np.uint64)[0]
             for name in set(names)}
    mark = np.array([marks[name] for name in names], np.uint64)
    for first, text, bounds in text_chunks(texts):
        words, starts, before = word_hashes(text, bounds, _VALUES)
        rows = first + np.repeat(np.arange(len(bounds) - 1), np.diff(before))
        piece = np.searchsorted(np.flatnonzero(_IS_BREAK[text]), starts)
        opens = np.append(True, (piece[1:] != piece[:-1]) | (rows[1:] != rows[:-1]))[:len(words)]
        yield text, starts, mixed(words ^ mark[rows]), rows, opens


def in_order(values: np.ndarray) -> np.ndarray:
    """Places of whole numbers in ascending order, equal ones by place."""
    bits = np.uint64(len(values).bit_length())
    if len(values) and int(values.max()) >> (64 - int(bits)):
        return np.argsort(values, kind="stable")
    packed = np.sort((values.astype(np.uint64) << bits) | np.arange(len(values), dtype=np.uint64))
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in order, a place of each, and for every id its number among them."""
    low = (np.uint64(1) << np.uint64(len(ids).bit_length())) - np.uint64(1)
    packed = np.sort((ids & ~low) | np.arange(len(ids), dtype=np.uint64))
    at = (packed & low).astype(np.int64)
    new = np.append(True, ids[at[1:]] != ids[at[:-1]])[:len(ids)]
    if (new[1:] & ((packed[1:] & ~low) == (packed[:-1] & ~low))).any():  # ids that differ in low bits only
        names, first, number = np.unique(ids, return_index=True, return_inverse=True)
        return names, first, number
    number = np.empty(len(ids), np.int64)
    number[at] = np.cumsum(new) - 1
    return ids[at[new]], at[new], number


def vocabulary(docs: DataFrame) -> DataFrame:
    """(id, lang, n): how often every word of every language occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(ids, rows) for _, _, ids, rows, _ in language_word_ids(*batch.columns)]
            ids, rows = (np.concatenate(part) for part in zip(*runs))
            names, at, number = distinct(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), batch.column(0).take(pa.array(rows[at])),
                 pa.array(np.bincount(number, minlength=len(names)))], names=["id", "lang", "n"])

    return docs.mapInArrow(count, "id long, lang string, n long").groupBy("id", "lang").agg(F.sum("n").alias("n"))


def spellings(docs: DataFrame, wanted: BitTable) -> DataFrame:
    """(id, word) of the wanted words, and perhaps of a few others."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = np.empty(0, np.uint64)
        for batch in batches:
            new, words = [], []
            for text, starts, ids, _, _ in language_word_ids(*batch.columns):
                names, at, _ = distinct(ids)
                fresh = wanted.may_hold(names[None]) & ~np.isin(names, told)
                ends = np.append(np.flatnonzero(_VALUES[text] == 0), len(text))
                for place in at[fresh].tolist():
                    # A word ends at a separator, or where the next text starts with a word.
                    end = ends[np.searchsorted(ends, starts[place])]
                    if place + 1 < len(starts):
                        end = min(end, starts[place + 1])
                    words.append(text[starts[place]:end].tobytes().lower().decode("utf-8", "replace"))
                new.append(names[fresh])
                told = np.concatenate([told, names[fresh]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(new).view(np.int64)), pa.array(words, pa.string())],
                                             names=["id", "word"])
            told = told[-WORDS_HELD:]

    return docs.mapInArrow(spell, "id long, word string").distinct()


class BitTable:
    """A set of word runs as bits by hash: an absent run is surely not in the set."""

    def __init__(self, runs: DataFrame, words: list[str]):
        key = F.col(words[0])
        for word in words[1:]:
            key = F.shiftleft(key, _TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - _TURN)).bitwiseXOR(F.col(word))
        slot = key.bitwiseAND(F.lit(TABLE_BITS - 1))
        bits = (runs.select(F.shiftright(slot, 6).alias("at"), F.expr("1L").alias("one"),
                            slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                .groupBy("at").agg(F.expr("bit_or(shiftleft(one, bit))").alias("bits")).toPandas())
        table = np.zeros(TABLE_BITS // 64, np.int64)
        table[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
        self.shared = runs.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def may_hold(self, runs: np.ndarray) -> np.ndarray:
        """For runs given as one row of ids per word."""
        table, key = self.shared.value, runs[0]
        for word in runs[1:]:
            key = ((key << np.uint64(_TURN)) | (key >> np.uint64(64 - _TURN))) ^ word
        bits = table[((key >> np.uint64(6)) & np.uint64(len(table) - 1)).astype(np.int64)]
        return (bits >> (key & np.uint64(63))) & np.uint64(1) == 1


class Outlines:
    """The phrases of three or more words that start or end as one whose score reaches its language's bar.

    All around a phrase that reaches the bar are among them, and all starts and ends of one. A
    phrase's first two words occur at least as often as all of it, so they bound its score by how
    often its first word occurs, and its last two words by its last.
    """

    def __init__(self, pairs: DataFrame, bars: DataFrame):
        pairs = with_bar(pairs, bars)
        self.opening, self.closing = [
            BitTable(pairs.filter(f"{SCORE.format(l=word, r='a')} >= bar"), ["w1", "w2"]) for word in ("first_word", "last_word")]

    def may_hold(self, runs: np.ndarray) -> np.ndarray:
        """For runs given as one row of ids per word."""
        return self.opening.may_hold(runs[:2]) | self.closing.may_hold(runs[-2:])


class Possible:
    """The runs that may be frequent: ``frequent`` ones, and those not counted for being outside ``outlines``."""

    def __init__(self, frequent: BitTable, outlines: Outlines):
        self.frequent, self.outlines = frequent, outlines

    def may_hold(self, runs: np.ndarray) -> np.ndarray:
        """For runs given as one row of ids per word."""
        return self.frequent.may_hold(runs) | ~self.outlines.may_hold(runs)


class Contenders:
    """The phrases of ``length`` words, the most there are, that can change the ranking.

    ``scored`` are the shorter candidates. A phrase counts if its score can reach its language's
    bar, by how often its first and its last word occur, or if a part of it one word shorter
    does: it may stand in for that part, and extends it.
    """

    def __init__(self, scored: DataFrame, bars: DataFrame, length: int):
        names = [f"w{i + 1}" for i in range(length - 1)]
        parts = saved(with_bar(scored.filter(F.size("phrase") == length - 1), bars).select(
            "*", *[F.col("phrase")[i].alias(name) for i, name in enumerate(names)]), "parts")
        self.ranked = BitTable(parts.filter("score >= bar"), names)
        # A phrase around such a part occurs at most ``a`` times, and at least as often without its outer word.
        self.opening, self.closing = [
            BitTable(parts.filter(f"{SCORE.format(l=word, r='a')} >= bar"), names) for word in ("first_word", "last_word")]

    def may_hold(self, runs: np.ndarray) -> np.ndarray:
        """For runs given as one row of ids per word."""
        start, end = runs[:-1], runs[1:]
        return ((self.opening.may_hold(start) & self.closing.may_hold(end))
                | self.ranked.may_hold(start) | self.ranked.may_hold(end))


class WordIndex:
    """Suffixes of a sequence of word ids, in order of their first ``depth`` words.

    0 is no word and separates pieces; a sequence starts with one.
    """

    def __init__(self, sequence: np.ndarray, depth: int):
        self.symbols, _, self.text = distinct(sequence)
        rank, span = self.text, 1
        while True:
            pair = (rank * (rank.max() + 1) + np.roll(rank, -span)).astype(np.uint64)
            span *= 2
            if span >= depth:
                break
            rank = distinct(pair)[2]
        self.order = in_order(pair)
        # Row i of the order becomes row j, one word longer on the left, where came_from[j] is i.
        self.came_from = in_order(self.text[self.order - 1])

    def words(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The first words of some suffixes, one row per word."""
        return np.stack([self.symbols[self.text[(self.order[rows] + i) % len(self.text)]] for i in range(count)])

    def phrases(self, count: int, marked: dict[int, BitTable]) -> tuple[np.ndarray, np.ndarray]:
        """All phrases of ``count`` words as rows of ids, and how often each occurs.

        Phrases with a part that ``marked``, by length, does not hold are left out.
        """
        symbol = self.text[self.order]
        interval, alive = symbol, symbol > 0
        for length in range(1, count + 1):
            if length > 1:
                tail = interval[self.came_from]
                new = np.append(True, (symbol[1:] != symbol[:-1]) | (tail[1:] != tail[:-1]))
                interval, alive = np.cumsum(new) - 1, alive & alive[self.came_from]
            starts = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
            going = alive[starts]
            if length in marked:
                going[going] = marked[length].may_hold(self.words(starts[going], length))
                alive = np.repeat(going, np.diff(starts, append=len(interval)))
        return self.words(starts[going], count), np.diff(starts, append=len(interval))[going]


def promising(sequence: np.ndarray, count: int, marked: dict[int, BitTable]) -> np.ndarray:
    """The sequence without words that are in no run of ``count`` words with marked parts only."""
    sequence = np.append(sequence, np.zeros(count, np.uint64))
    starts = len(sequence) - count
    good = np.ones(starts, bool)
    for length, table in sorted(marked.items()):
        if length >= count - 1 or length == 1:
            runs = np.stack([sequence[i:len(sequence) - length + 1 + i] for i in range(length)])
            fits = (runs != 0).all(axis=0)
            fits[fits] = table.may_hold(runs[:, fits])
            for i in range(count - length + 1):
                good &= fits[i:i + starts]
    kept = np.zeros(len(sequence), bool)
    for i in range(count):
        kept[i:i + starts] |= good
    # One separator before each stretch of kept words is enough.
    return np.where(kept, sequence, 0)[kept | np.append(kept[1:], False)]


def phrase_counts(docs: DataFrame, count: int, marked: dict[int, BitTable]) -> DataFrame:
    """(w1, w2, ..., f): the phrases of ``count`` words whose parts ``marked`` may hold."""
    names = [f"w{i + 1}" for i in range(count)]

    def index(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, sizes = WordIndex(np.concatenate(parts), count).phrases(count, marked)
        return pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)) for w in found] + [pa.array(sizes, pa.int64())],
                                          names=[*names, "f"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, ids, _, opens in language_word_ids(*batch.columns):
                sequence = np.zeros(len(ids) + int(opens.sum()) + 1, np.uint64)
                sequence[np.arange(len(ids)) + np.cumsum(opens)] = ids
                parts.append(promising(sequence, count, marked))
                held += len(parts[-1])
                if held > SHARD_WORDS:
                    yield index(parts)
                    parts, held = [], 0
        if held:
            yield index(parts)

    return (docs.mapInArrow(search, ", ".join(f"{n} long" for n in [*names, "f"]))
            .groupBy(*names).agg(F.sum("f").alias("f")))


def leading(rows: DataFrame, falling: list[str], rising: list[str], top: int) -> DataFrame:
    """The first ``top`` rows of each language with their rank, chosen in ``SALTS`` parts beforehand."""
    order = [*[F.desc(name) for name in falling], *rising]
    part = F.pmod(F.xxhash64(*falling, *rising), F.lit(SALTS))
    for groups in (["lang", part], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        rows = rows.withColumn("rank", place.cast("long")).filter(F.col("rank") <= top)
    return rows


def with_bar(rows: DataFrame, bars: DataFrame) -> DataFrame:
    """``rows`` with the ``bar`` of their language, 0 where it has none."""
    return rows.join(F.broadcast(bars), "lang", "left").fillna(0, ["bar"])


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(lang, w1, w2, a, first_word, last_word, score) of pairs of frequent words."""
    return saved(pairs.join(words.select(F.col("id").alias("w1"), "lang", F.col("n").alias("first_word")), "w1")
                 .join(words.select(F.col("id").alias("w2"), F.col("n").alias("last_word")), "w2")
                 .select("lang", "w1", "w2", F.col("f").alias("a"), "first_word", "last_word")
                 .withColumn("score", F.expr(SCORE.format(l="first_word", r="last_word"))), "pairs")


def likely_bars(pairs: DataFrame, top: int) -> DataFrame:
    """(lang, bar): a score that the first ``top`` phrases of a language likely reach."""
    last = leading(pairs.select("lang", "score", "w1", "w2"), ["score"], ["w1", "w2"], top).filter(F.col("rank") == top)
    return saved(last.select("lang", F.expr(f"score div {LIKELY_PART}").alias("bar")), "likely")


def sure_bars(scored: DataFrame, runs: DataFrame, languages: DataFrame, bars: DataFrame,
              length: int, least: int, top: int) -> DataFrame:
    """(lang, bar): a score that the first ``top`` phrases of a language surely reach.

    ``scored`` are the candidates shorter than ``length`` words, the most there are, that were
    counted by ``bars``, and ``runs`` their parts.
    """
    size = F.size("phrase")
    parts = scored.filter(size == length - 1)
    # If x of the f places of some words follow a word and y precede another, x + y - f or more do both.
    before, after = [parts.groupBy(F.slice("phrase", start, length - 2).alias("words")).agg(
        F.max(F.struct("a", "phrase")).alias(side)) for start, side in ((2, "before"), (1, "after"))]
    certain = (before.join(after, "words").join(runs, "words")
               .select(F.concat(F.slice("before.phrase", 1, 1), "after.phrase").alias("phrase"),
                       F.expr("before.a + after.a - f").alias("a")).filter(F.col("a") >= least))
    # Whether these stand is settled: all around them are counted, and no more frequent than those one word longer.
    settled = with_bar(scored.filter(F.col("stands") & (size < length - 1)), bars).filter("score >= bar")
    return saved(leading(least_cuts(certain, runs, languages).select("lang", "score", "phrase")
                         .union(settled.select("lang", "score", "phrase")), ["score"], ["phrase"], top)
                 .filter(F.col("rank") == top).select("lang", F.col("score").alias("bar")), "bars")


def word_runs(frequent: dict[int, DataFrame]) -> DataFrame:
    """(words, f) of the frequent runs of every length."""
    runs = None
    for count, rows in frequent.items():
        rows = rows.select(F.array(*[f"w{i + 1}" for i in range(count)]).alias("words"), "f")
        runs = rows if runs is None else runs.unionByName(rows)
    return saved(runs, "runs")


def least_cuts(phrases: DataFrame, runs: DataFrame, languages: DataFrame) -> DataFrame:
    """Phrases that occur ``a`` times with their language, the cut that scores least, and its score.

    ``first_word`` and ``last_word`` tell how often these occur. A phrase with a part that is
    not in ``runs`` scores 0: such parts are left out only where the phrase can't rank.
    """
    first, rest = runs.toDF("first", "l"), runs.toDF("rest", "r")
    return (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
            .withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")),
                          "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
            .join(first, "first", "left").join(rest, "rest", "left")
            .withColumn("score", F.coalesce(F.expr(SCORE.format(l="l", r="r")), F.lit(0)))
            .groupBy(*phrases.columns).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"),
                                           F.max("l").alias("first_word"), F.max("r").alias("last_word"))
            .select("*", F.col("phrase")[0].alias("id"), "cut.score").join(languages, "id").drop("id"))


def scored_phrases(runs: DataFrame, languages: DataFrame, inside_percent: int) -> DataFrame:
    """``least_cuts`` of all runs of two or more words, and what the longer ones around each tell.

    A phrase ``stands`` unless one around it is nearly as frequent.
    """
    size = F.size("words")
    candidates = runs.filter(size > 1)
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.struct(
            F.slice("words", i, n).alias("words"), ((i == 2) & (n == size - 1)).alias("left"),
            ((i == 1) & (n == size - 1)).alias("right")))))
    around = (candidates.filter(size > 2).select("f", F.inline(parts)).groupBy("words").agg(
        F.max("f").alias("around"), F.count_if("left").alias("left_extensions"),
        F.count_if("right").alias("right_extensions")))
    stands = F.coalesce(100 * F.col("around") < inside_percent * F.col("f"), F.lit(True))
    phrases = candidates.join(around, "words", "left").select(
        F.col("words").alias("phrase"), F.col("f").alias("a"), stands.alias("stands"), "left_extensions", "right_extensions")
    return saved(least_cuts(phrases, runs, languages), "scored")


def common_phrases(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000,
                   inside_percent: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score, left_extensions, right_extensions).

    Texts, with A-Z in lower case, are cut into pieces at ``.,;:!?`` and line ends and into
    words at blanks and tabs. Candidates are the phrases of 2 to ``longest`` words within a
    piece that occur ``a`` >= ``least`` times in a language of ``n`` words. Cut in two parts
    that occur ``l`` and ``r`` times, a phrase scores floor(2,000,000 * a / (l + r)), and its
    lowest-scoring cut counts, the first on ties. A candidate within a longer one that occurs
    at least ``inside_percent`` as often is left out. The ``top`` of each language are ranked
    by score, then ``a``, then the phrase's bytes. The extensions tell how many candidates are
    the phrase and one more word on that side.

    Null texts are empty, documents without a language are in ``und``, repeated rows count
    again, and other columns are not read. An empty table gives an empty table.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(vocabulary(texts), "vocabulary")
    common = words.filter(F.col("n") >= least)
    languages = common.select("id", "lang")
    frequent = {1: common.select(F.col("id").alias("w1"), F.col("n").alias("f"))}
    marked = {1: BitTable(frequent[1], ["w1"])}

    def count_phrases(count: int) -> BitTable:
        frequent[count] = saved(phrase_counts(texts, count, marked).filter(F.col("f") >= least), f"phrases{count}")
        return BitTable(frequent[count], [f"w{i + 1}" for i in range(count)])

    def count_between(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
        outlines = Outlines(pairs, bars)
        for count in range(3, longest):
            marked[count] = outlines
            marked[count] = Possible(count_phrases(count), outlines)
        runs = word_runs({count: frequent[count] for count in range(1, longest)})
        return runs, scored_phrases(runs, languages, inside_percent)

    marked[2] = count_phrases(2)
    if longest > 3:
        pairs = scored_pairs(frequent[2], common)
        likely = likely_bars(pairs, top)
        runs, scored = count_between(likely)
        bars = sure_bars(scored, runs, languages, likely, longest, least, top)
        if not with_bar(likely.withColumnRenamed("bar", "likely"), bars).filter("bar < likely").isEmpty():
            _, scored = count_between(bars)
        marked[longest] = Contenders(scored, bars, longest)
    if longest > 2:
        count_phrases(longest)

    scored = scored_phrases(word_runs(frequent), languages, inside_percent).filter("stands")
    # Only phrases that can be among the first are spelt out: those of the best pairs of score and frequency.
    pairs = leading(scored.groupBy("lang", "score", "a").agg(F.count(F.lit(1)).alias("phrases")), ["score", "a"], [], top)
    upto = F.sum("phrases").over(Window.partitionBy("lang").orderBy("rank"))
    pairs = pairs.withColumn("better", upto - F.col("phrases")).filter(F.col("better") < top)
    first = saved(scored.join(pairs.select("lang", "score", "a"), ["lang", "score", "a"]), "first")
    used = first.select(F.explode("phrase").alias("id")).distinct()
    spelt = (first.select("*", F.posexplode("phrase").alias("place", "id"))
             .join(spellings(texts, BitTable(used, ["id"])), "id")
             .groupBy("phrase", "lang", "a", "left_extensions", "right_extensions", "cut")
             .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt")))
    named = spelt.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score", *[
        F.coalesce(f"{side}_extensions", F.lit(0)).alias(f"{side}_extensions") for side in ("left", "right")])
    return (leading(named, ["score", "a"], ["phrase"], top)
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "left_extensions", "right_extensions"))
