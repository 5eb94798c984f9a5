"""Group the words of a corpus that differ by one letter, and find the usual form of each.

Near words are found with grams of variable length. A gram starts at each place of a word and grows
while it is frequent among all words, so common beginnings get long, telling grams and rare ones
stay short. One edit can only change the grams that hold the edited letter, at most as many as
overlap in one place of the word. So of any word, one more than that many grams are enough to share
one with each near word, and the rarest ones are taken. The pairs that share such a gram are then
verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.common import by_bytes, id_and_text, not_broadcast, stored

_LETTERS = re.compile("[a-zÀ-ÿ]+")
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
FREQUENT = 100
COUNTED_WORDS = 200_000  # distinct words that a task counts before it hands them on


def lowered(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode().lower().decode()  # lower() of bytes changes A-Z only


def letter_runs(text: str) -> list[str]:
    """The maximal runs of letters (A-Z and U+00C0 to U+00FF) of a text in lower case."""
    return _LETTERS.findall(text)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all letter runs of the column text. Tasks count before the shuffle, so a very
    frequent word is few rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()),
                                               pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in by_bytes(batch):
                for text in part.column("text").to_pylist():
                    seen.update(letter_runs(lowered(text)))
                if len(seen) > COUNTED_WORDS:
                    yield counts()
                    seen.clear()
        yield counts()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def _all_grams(words: DataFrame) -> DataFrame:
    """(word, place, gram) of every size from each place; `<` and `>` stand for the word's ends."""
    framed, length = F.concat(F.lit("<"), "word", F.lit(">")), F.char_length("word") + 2
    return words.select("word", F.inline(F.flatten(F.transform(
        F.sequence(F.lit(1), length + 1 - SHORTEST_GRAM), lambda at: F.transform(
            F.sequence(F.lit(SHORTEST_GRAM), F.least(F.lit(LONGEST_GRAM), length + 1 - at)),
            lambda size: F.struct(at.alias("place"), F.substring(framed, at, size).alias("gram")))))))


def _telling_grams(words: DataFrame, frequent: int) -> DataFrame:
    """(word, gram): of each word its rarest grams, one more than a single edit can change.

    From each place a word has the shortest gram with up to `frequent` occurrences among all words,
    or else the longest there is."""
    grams = _all_grams(words)
    counts = grams.groupBy("gram").agg(F.count("*").alias("seen"))
    size = F.char_length("gram")
    turn = F.when(F.col("seen") <= frequent, size).otherwise(2 * LONGEST_GRAM + 1 - size)
    listed = grams.join(not_broadcast(counts), "gram").groupBy("word").agg(F.sort_array(F.collect_list(
        F.struct("place", turn.alias("turn"), "seen", "gram"))).alias("grams"))
    one = listed.select("word", F.filter("grams", lambda g, i: (i == 0) | (
        g["place"] != F.col("grams")[F.greatest(i - 1, F.lit(0))]["place"])).alias("grams"))
    # Grams over one letter, at the letter where most overlap.
    over = F.array_max(F.transform(
        F.sequence(F.lit(1), F.char_length("word") + 2),
        lambda at: F.size(F.filter("grams", lambda g: (g["place"] <= at) & (
            at < g["place"] + F.char_length(g["gram"]))))))
    rarest = F.sort_array(F.transform("grams", lambda g: F.struct(g["seen"], g["gram"].alias("gram"))))
    return one.select("word", F.explode(F.array_distinct(F.slice(rarest, F.lit(1), over + 1)["gram"])).alias("gram"))


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """(word, near) for every two of the distinct `words` that differ by one inserted, deleted or
    replaced letter, both ways. Words need a length of LONGEST_GRAM + SHORTEST_GRAM - 2 or more."""
    grams = stored(_telling_grams(words, frequent), "telling-grams")
    x, y = grams.alias("x"), grams.alias("y")
    sizes = F.abs(F.char_length("x.word") - F.char_length("y.word")) <= 1
    pairs = (x.join(not_broadcast(y), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.word") < F.col("y.word")) & sizes
                    & (F.levenshtein("x.word", "y.word", 1) == 1))
             .select(F.col("x.word").alias("word"), F.col("y.word").alias("near")).distinct())
    pairs = stored(pairs, "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of words with a form: forms are followed to the last one. Each is several times
    as frequent as the one before, so chains are short, and each round doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(not_broadcast(ahead), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5,
                      frequent: int = FREQUENT, text_col: str = "text") -> DataFrame:
    """The words of `docs` with their usual forms: word, form, root, n, n_near, form_n.

    Words are runs of letters in lower case with at least `min_letters` letters and `min_count`
    occurrences (n). The form is the most frequent of the n_near words that differ by one letter,
    the first in code-point order among equals, if it has at least `times` as many occurrences
    (form_n); else it is null. The root is where following forms ends: the word itself if it has
    none. Null and empty texts have no words; repeated rows count each. `frequent` changes the work
    only: grams with more occurrences among the words grow.
    """
    if min_letters < LONGEST_GRAM + SHORTEST_GRAM - 2:
        raise ValueError(f"min_letters must be {LONGEST_GRAM + SHORTEST_GRAM - 2} or more")
    if times < 2:
        raise ValueError("times must be 2 or more")
    counts = word_counts(id_and_text(docs, text_col, text_col))
    words = stored(counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = near_words(words.select("word"), frequent).join(not_broadcast(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    usual = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.minus") >= times * F.col("n")
    found = stored(words.join(not_broadcast(usual), "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(enough, -F.col("best.minus")).alias("form_n")), "forms")
    return found.join(not_broadcast(_roots(found.where("form is not null"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
