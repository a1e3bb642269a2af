"""Group the spelling variants of a vocabulary.

Two words are near if one letter was inserted, deleted or replaced.  Every word,
marked at its end, is turned into all its rotations, as in a permuterm index.
A rotation that starts right after an edited letter ends with that letter, so
words that differ in it share everything before: a prefix range of the sorted
rotations.  A word without the letter has that prefix as a whole rotation.  A
range holds at most one word for each letter of the alphabet, and one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.llm.storage import stored

#: What separates words: anything but Latin letters, with A-Z lower-cased before.
BETWEEN_WORDS = r"[^a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Marks the end of a word in its rotations.
END = "\u0000"


def word_runs(text: Column) -> Column:
    """The runs of Latin letters of a text, A-Z lower-cased; some may be empty."""
    return F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words (word, n) of at least ``least_length`` letters that occur often enough in the column text.

    Null texts hold no words; repeated rows count again."""
    words = docs.select(F.explode(word_runs(F.col("text"))).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the marked words, whole and without the letter before their start.

    Each keeps its word and n.  ``skips`` says that a letter is left out, and
    ``first`` that the letter before it is another one."""
    start, size = F.col("start"), F.length("word")
    before = lambda end: F.substring("word", F.lit(1), end)
    after = F.substring("word", start + 1, size)
    cut = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("start"))
    whole = cut.select(F.concat(after, F.lit(END), before(start)).alias("rotation"), "word", "n",
                       F.lit(False).alias("skips"), F.lit(False).alias("first"))
    short = cut.where("start > 0").select(
        F.concat(after, F.lit(END), before(start - 1)).alias("rotation"), "word", "n", F.lit(True).alias("skips"),
        ((start == 1) | (F.substring("word", start, F.lit(1)) != F.substring("word", start - 1, F.lit(1)))).alias("first"))
    return whole.union(short)


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words once in each direction: word, n, near, near_n."""
    ordered = rotations(words).repartitionByRange("rotation").sortWithinPartitions("rotation")
    ranges = ordered.groupBy("rotation").agg(F.collect_list(F.struct("word", "n", "skips", "first")).alias("range"))
    pairs = (ranges.where(F.size("range") > 1).select(F.explode("range").alias("x"), "range")
             .select("x", F.explode("range").alias("y")))
    # A letter of a run of equal letters can be inserted at several places; only the first counts.
    inserted = (F.col("x.skips") & F.col("x.first") & ~F.col("y.skips")) | (F.col("y.skips") & F.col("y.first") & ~F.col("x.skips"))
    replaced = F.col("x.skips") & F.col("y.skips") & (F.col("x.word") != F.col("y.word"))
    return pairs.where(inserted | replaced).select("x.word", "x.n", F.col("y.word").alias("near"), F.col("y.n").alias("near_n"))


def follow(links: DataFrame) -> DataFrame:
    """Where chains of links (word, root) end; they must not run in circles."""
    links = stored(links, "word_links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "word_links")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The likely right form of each word of a vocabulary (word, n).

    Returns a row per word: word, n, n_near (number of near words), form (its
    near word of largest n, the first in code-point order among equals, if that
    occurs at least ``times`` as often), form_n and root (where forms of forms
    end; the word itself without a form).  Words must be distinct and not null.
    An empty vocabulary gives an empty table.
    """
    if times < 2:
        raise ValueError("a form must occur more often than its word")
    words = stored(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    accepted = -F.col("best.n") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(accepted, F.col("best.word")).alias("form"),
        F.when(accepted, -F.col("best.n")).alias("form_n")), "word_forms")
    roots = follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
