"""Grouping spelling variants of words, with PartEnum signatures.

A word's letters are taken as a set of (letter, how often it came before).  One
inserted, deleted or replaced letter changes at most two members of that set.
The possible members are dealt to ``PARTS`` parts, so two such words agree in
all but two parts: a signature is what a word has in all parts but two, and the
words of every pair share one.  They also share their first or last letters,
whichever side the change isn't on, and these go into the signature too.
Words are joined by signature and compared in the join itself.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import written

#: Runs of Latin letters, those with marks included.
WORD = r"[A-Za-zÀ-ÿ]+"
PARTS = 5


def count_words(docs: DataFrame, min_chars: int, min_count: int, text: str = "text") -> DataFrame:
    """(word, n) for each word of the texts, with A-Z in lower case, that is long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word")).where(F.char_length("word") >= min_chars)
    folded = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(folded.alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def signatures(word: str, min_chars: int) -> Column:
    """Hashes of which two words of ``min_chars`` letters or more share one, if one change makes them equal."""
    letters = F.split(word, "")
    times = lambda letter: F.size(F.filter(letters, lambda other: other == letter))
    members = F.flatten(F.transform(F.array_distinct(letters), lambda letter: F.transform(F.sequence(F.lit(1), times(letter)), lambda k: F.xxhash64(letter, k))))
    part = lambda k: F.aggregate(F.filter(members, lambda member: F.pmod(member, F.lit(PARTS)) == k), F.lit(0).cast("bigint"), lambda all, member: all.bitwiseXOR(member))
    half = min_chars // 2
    sides = [F.left(F.col(word), F.lit(half)), F.right(F.col(word), F.lit(half))]
    parts = F.array(*(part(k) for k in range(PARTS)))
    chosen = [(k, side, kept) for k, kept in enumerate(combinations(range(PARTS), PARTS - 2)) for side in (0, 1)]
    # The parts are named once and read many times.
    return F.get(F.transform(F.array(parts), lambda each: F.array(*(F.xxhash64(F.lit(k), F.lit(side), sides[side], *(each[p] for p in kept)) for k, side, kept in chosen))), F.lit(0))


def near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """(word, near, near_n): each word of ``words`` (word, n) with each that one change makes equal to it."""
    keyed = words.select("word", "n", F.explode(signatures("word", min_chars)).alias("key"))
    # Every word has 20 keys, which Spark doesn't count when it judges what is small enough for the driver to send around.
    other = keyed.toDF("near", "near_n", "key").hint("merge")
    one_change = F.levenshtein("word", "near", 1) == 1
    pairs = keyed.join(other, (keyed["key"] == other["key"]) & (F.col("word") < F.col("near")) & one_change).select("word", "n", "near", "near_n").distinct()
    return pairs.select("word", "near", "near_n").unionAll(pairs.select(F.col("near"), F.col("word"), F.col("n")))


def last_forms(links: DataFrame) -> DataFrame:
    """(word, root): where each word of ``links`` (word, root) ends if its links are followed.

    Each turn doubles the length of the way followed.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(links.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def group_spellings(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of the texts.

    Words have ``min_chars`` letters and occur ``min_count`` times in all texts
    (``n``), at least.  Two are near if one inserted, deleted or replaced letter
    makes them equal.  ``form`` is the most frequent near word (of equally
    frequent ones the first in order) if it is ``times`` as frequent as the word,
    else NULL; ``root`` is where forms of forms end, the word itself without any.
    NULL and empty texts have no words, and repeated rows count each time.  Other
    columns are ignored.
    """
    words = written(count_words(docs, min_chars, min_count, text), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    judged = written(
        words.join(near.hint("merge"), "word", "left").select(
            "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n")
        ),
        "spellings",
    )
    roots = last_forms(judged.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
