"""A hierarchical Pitman-Yor language model over words, trained and applied with Spark.

The context of a word is the word before it.  Every context is a restaurant
whose customers are the words that follow; all of them share one parent
restaurant, whose customers are their tables and whose own parent is uniform
over the vocabulary.  A Gibbs sweep seats the customers of every restaurant
anew, given the tables of the sweep before.  Pairs of words are independent of
each other within a sweep but for the totals of their context and their word,
so the pairs are spread over tasks and only totals meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches, written
from storeledger.llm.textscan import FOLD, PIECE_BYTES, Words, find_words, mix, sliced, string_buffer
from storeledger.llm.vocabulary import FREQUENT_PARTS

#: A sweep seats a batch of words in far less than a second; a worker silent for so long is stuck.
SWEEP_IDLE_SECONDS = 45
#: The hash of the token that ends each text; its string is empty.
END = np.uint64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Folded bytes, and the words of each text followed by one end token."""
    data, bounds = string_buffer(texts)
    data = FOLD[data]
    words = find_words(data, bounds)
    at = np.searchsorted(words.row, np.arange(len(texts)), side="right")
    zero = np.zeros(len(texts), np.int64)
    return data, Words(*(np.insert(column, at, value) for column, value in zip(words, (np.arange(len(texts)), zero, zero, np.full(len(texts), END)))))


def contexts(words: Words) -> np.ndarray:
    """Per token, the hash of the one before it; a text begins after the end of another."""
    return np.append(END, words.code[:-1])[: len(words.code)]


def pair_codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each pair of a context and a word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(context, word, n): how often each token follows each other one."""
    for batch in sliced(batches, "text", 8 * PIECE_BYTES):
        _, words = tokens(batch.column("text"))
        context = contexts(words)
        _, first, counts = np.unique(pair_codes(context, words.code), return_index=True, return_counts=True)
        yield pa.record_batch({"context": context[first].view(np.int64), "word": words.code[first].view(np.int64), "n": counts.astype(np.int64)})


def _uniform(code: np.ndarray, turn: int) -> np.ndarray:
    """Random numbers that depend on nothing but the word and the turn, so that reruns agree."""
    return mix(code + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))).astype(np.float64) / 2.0**64


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, code: np.ndarray, turn: int) -> np.ndarray:
    """Tables that the customers of each dish take, one after another.

    ``pull`` is the weight of a new table.  From the ninth on, customers come
    in parties of an eighth of those seated, who find the same tables.
    """
    tables, seated = np.minimum(customers, 1), 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        party = np.minimum(max(1, seated // 8), customers[active] - seated)
        new = pull[active] / (seated - discount * tables[active] + pull[active])
        tables[active] += np.minimum(np.floor(party * new + _uniform(code[active], turn * 1000 + seated)), party).astype(tables.dtype)
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


class Restaurants:
    """Totals of one sweep, from which any word's probability follows.

    Customers and tables are those of each context, as numbers or as columns;
    for columns, ``all_tables`` gives the tables of all contexts together.
    """

    def __init__(self, customers, tables, root_tables: float, vocabulary: int, discounts: tuple[float, float], strength: float = 1.0, all_tables: float | None = None):
        self.customers, self.tables, self.root_tables = customers, tables, root_tables
        self.all_tables = tables.sum() if all_tables is None else all_tables
        self.base, self.discounts, self.strength = 1 / (vocabulary + 1), discounts, strength

    def parent(self, tables, root):
        """The parent restaurant's probability of words with so many tables below and above."""
        spread = self.strength + self.discounts[0] * self.root_tables
        return (tables - self.discounts[0] * root + spread * self.base) / (self.strength + self.all_tables)

    def opening(self):
        """Per context, the weight of a new table, to be shared out by the parent."""
        return self.strength + self.discounts[1] * self.tables

    def probability(self, counts: np.ndarray, tables: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Per word and context, the predictive probability."""
        parent = self.parent(tables.sum(axis=1), root)[:, None]
        return (counts - self.discounts[1] * tables + self.opening() * parent) / (self.strength + self.customers)


def _codes(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy().view(np.uint64)


def _seat_pairs(discount: float, turn: int):
    """Seats the customers of each pair anew."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pull = batch.column("opening").to_numpy() * batch.column("chance").to_numpy()
            tables = seat(batch.column("n").to_numpy(), pull, discount, pair_codes(_codes(batch, "context"), _codes(batch, "word")), turn)
            yield pa.record_batch({"context": batch.column("context"), "word": batch.column("word"), "n": batch.column("n"), "tables": tables})

    return scan


def _seat_words(discount: float, spread: float, turn: int):
    """Seats the tables of each word, as customers of the parent restaurant."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = batch.column("above").to_numpy()
            root = seat(above, np.full(len(above), spread), discount, _codes(batch, "word"), turn)
            yield pa.record_batch([*batch.columns, pa.array(root)], [*batch.schema.names, "root"])

    return scan


def _pair_gains(discount: float):
    """(code, n, gain): by how much a pair is likelier, as log10, than if it had never been seen."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, tables, opening, chance = (batch.column(name).to_numpy() for name in ("n", "tables", "opening", "chance"))
            code = pair_codes(_codes(batch, "context"), _codes(batch, "word"))
            yield pa.record_batch({"code": code.view(np.int64), "n": n, "gain": np.log10(1 + (n - discount * tables) / (opening * chance)).astype(np.float32)})

    return scan


class Known:
    """Values of frequent words or pairs by their hash, with a last row for all others."""

    def __init__(self, table: pa.Table):
        codes = table["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.values = {name: np.append(table[name].to_numpy()[order], 0) for name in table.column_names if name != "code"}

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Row of each hash; the last one if it is not here."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, len(self.codes))


def _look_up(shared, add_one: float):
    """Per text, the sums over frequent words and pairs, and a row for each other one to be joined."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_pairs = map(Known, shared.value)
        for batch in sliced(batches, "text", 4 * PIECE_BYTES):
            rows = batch.num_rows
            _, words = tokens(batch.column("text"))
            context = contexts(words)
            pairs = pair_codes(context, words.code)
            word, before, pair = known_words.find(words.code), known_words.find(context), known_pairs.find(pairs)
            here = word < len(known_words.codes)
            total_of = lambda values: np.bincount(words.row, weights=values, minlength=rows)
            score = total_of(known_words.values["as_word"][word] + known_words.values["as_context"][before] + known_pairs.values["gain"][pair])
            base = total_of(np.where(here, np.log10(known_words.values["n"][word] + 1) - add_one, 0))
            rare = [np.flatnonzero(~here), np.flatnonzero(before == len(known_words.codes)), np.flatnonzero(pair == len(known_pairs.codes))]
            row = np.concatenate([words.row[at] for at in rare])
            code = np.concatenate([words.code[rare[0]], context[rare[1]], pairs[rare[2]]])
            order = np.lexsort((code, row))
            first = np.flatnonzero(np.append(True, (row[order][1:] != row[order][:-1]) | (code[order][1:] != code[order][:-1]))[: len(order)])
            role = np.repeat(np.arange(3), [len(at) for at in rare])[order]
            times = [np.add.reduceat(role == k, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64) for k in range(3)]
            own = lambda values, kind=np.int64: np.concatenate([np.asarray(values, kind), np.zeros(len(first), kind)])
            later = lambda values: np.concatenate([np.zeros(rows, np.int64), values])
            yield pa.record_batch({
                "id": pa.concat_arrays([batch.column("id"), batch.column("id").take(pa.array(row[order[first]]))]),
                # The rows of whole texts add nothing for what they are joined to; any number spreads them.
                "code": np.concatenate([mix(np.arange(rows, dtype=np.uint64)), code[order[first]]]).view(np.int64),
                "words": later(times[0]), "contexts": later(times[1]), "pairs": later(times[2]),
                "n_tokens": own(np.bincount(words.row, minlength=rows)), "n_known": own(total_of(here)), "base": own(base, float), "score": own(score, float),
            })

    return scan


def _discount(ones: int, twos: int) -> float:
    return float(np.clip(ones / max(ones + 2 * twos, 1), 0.05, 0.95))


def score_texts(docs: DataFrame, train: Column, sweeps: int = 4, kept: int = 2, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per document.

    The model learns from all rows for which ``train`` is true.  Tokens are
    words with A-Z in lower case and one end per text, also for NULL and empty
    texts.  ``score`` is the log10 probability of a text, each token given the
    one before it, with the seating averaged over the last ``kept`` of
    ``sweeps`` Gibbs sweeps; ``base_score`` that of single words with one added
    to each count.  ``n_known`` counts tokens seen in training.  Perplexity is
    10 ** (-score / n_tokens).  Rows that share an id, NULL included, are
    scored as one document.  Other columns are ignored.
    """
    taught = docs.where(train).select(F.col(text).alias("text"))
    counted = map_batches(taught, _count, "context bigint, word bigint, n bigint").groupBy("context", "word").agg(F.sum("n").alias("n"))
    pairs = written(counted.withColumn("tables", F.lit(1).cast("bigint")), "pairs")
    # Each token is a context as often as it is a word, as a text's first word follows an end.
    words = written(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("above")), "words")
    size, total, ones_above, twos_above = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("above") == 1), F.count_if(F.col("above") == 2)).first()
    ones, twos = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discounts = (_discount(ones_above, twos_above), _discount(ones, twos))

    # A pair that occurs once has one table whatever the turn, so only the others are seated anew.
    single, seated = pairs.where("n = 1"), pairs.where("n > 1")
    root_tables, samples, seatings = size, [], []
    for turn in range(sweeps + 1):
        if turn:
            placed = seated.join(samples[-1].select(F.col("word").alias("context"), "opening"), "context").join(samples[-1].select("word", "chance"), "word")
            seated = written(map_batches(placed, _seat_pairs(discounts[1], turn), seated.schema), "seating", SWEEP_IDLE_SECONDS)
        # Customers who joined a table are missing from the tables of their context and of their word.
        joined, none = F.col("tables") - F.col("n"), F.lit(0).cast("bigint")
        changes = seated.select(F.col("context").alias("word"), none.alias("n"), joined.alias("tables"), none.alias("above")).union(seated.select("word", none, none, joined))
        totals = words.select("word", "n", F.col("n").alias("tables"), F.col("n").alias("above")).union(changes).groupBy("word").agg(*(F.sum(c).alias(c) for c in ("n", "tables", "above")))
        spread = (1 + discounts[0] * root_tables) / (size + 1)
        state = written(map_batches(totals, _seat_words(discounts[0], spread, turn), "word bigint, n bigint, tables bigint, above bigint, root bigint"), "words", SWEEP_IDLE_SECONDS)
        all_tables, root_tables = (x or 0 for x in state.agg(F.sum("tables"), F.sum("root")).first())
        sample = Restaurants(F.col("n"), F.col("tables"), root_tables, size, discounts, all_tables=all_tables)
        samples.append(state.select("word", "n", sample.opening().alias("opening"), sample.parent(F.col("above"), F.col("root")).alias("chance"), F.lit(sample.parent(0, 0)).alias("unseen")))
        seatings.append(seated)

    of_words = reduce(DataFrame.union, samples[-kept:]).groupBy("word").agg(F.first("n").alias("n"), *(F.avg(c).alias(c) for c in ("opening", "chance", "unseen")))
    of_words = written(of_words, "model")
    of_pairs = reduce(DataFrame.union, seatings[-kept:]).groupBy("context", "word").agg(F.first("n").alias("n"), F.avg("tables").alias("tables")).union(single)
    placed = of_pairs.join(of_words.select(F.col("word").alias("context"), "opening"), "context").join(of_words.select("word", "chance"), "word")
    gains = written(map_batches(placed, _pair_gains(discounts[1]), "code bigint, n bigint, gain float"), "model")
    logs = of_words.select(F.col("word").alias("code"), "n", F.log10("chance").alias("as_word"), F.log10(F.col("opening") / (1 + F.col("n"))).alias("as_context"))
    often = F.col("n") * FREQUENT_PARTS >= F.lit(total)
    shared = docs.sparkSession.sparkContext.broadcast((logs.where(often).toArrow(), gains.where(often).select("code", "gain").toArrow()))
    unseen = of_words.select("unseen").first()
    unknown, add_one = float(np.log10(unseen[0])) if unseen else 0.0, float(np.log10(total + size + 1))

    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    found = map_batches(docs, _look_up(shared, add_one), f"id {kind}, code bigint, words bigint, contexts bigint, pairs bigint, n_tokens bigint, n_known bigint, base double, score double")
    no_log = F.lit(None).cast("double")
    rare = logs.where(~often).withColumn("gain", no_log).union(gains.where(~often).select("code", no_log, no_log, no_log, "gain"))
    n, as_word, as_context, gain = (F.coalesce(F.col(f"rare.{c}"), F.lit(other)) for c, other in (("n", 0), ("as_word", unknown), ("as_context", 0.0), ("gain", 0.0)))
    return (
        found.join(rare.alias("rare"), "code", "left")
        .groupBy("id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(n > 0, F.col("words")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.col("words") * (F.log10(n + 1) - add_one)).alias("base_score"),
            F.sum(F.col("score") + F.col("words") * as_word + F.col("contexts") * as_context + F.col("pairs") * gain).alias("score"),
        )
        .select(F.col("id").alias(id), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
    )
