"""Mining hard negatives by exact inner products, with candidate lists shared by clusters of anchors.

Anchors that point in similar directions form a cluster.  No member can score
higher with a vector than the vector's angle to the cluster's centre allows,
less the widest angle of a member.  Candidates are sorted by this bound once
for the whole cluster.  Every member walks the list until no later candidate
can still matter.

Anchors and vectors are both cut into groups of bounded size, and each pair of
groups is searched in one task's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.scratch import map_batches, written
from storeledger.session import ship_package

#: Anchors that share a list, and vectors in it, about.
MEMBERS, LISTED = 2048, 4096
#: Anchors from which at most this number of centres is learnt, and their number at most.
SAMPLE, CENTRES = 16384, 256
#: Candidates that members take from a list at a time.
STEP = 256

FOUND = "id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """One row per vector, scaled and rounded down; missing last components are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64) if len(vectors) else np.zeros(0, np.int64)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < sizes[:, None]] = np.floor(scale * pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float))
    return matrix


def _directions(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def centres(matrix: np.ndarray, count: int, turns: int = 5) -> np.ndarray:
    """Directions of ``count`` clusters of the rows (k-means on the sphere, from evenly spaced rows)."""
    rows = _directions(matrix)
    found = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(turns):
        nearest = np.argmax(rows @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        found = np.where(np.any(sums, axis=1, keepdims=True), _directions(sums), found)
    return found


def _bounds(members: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """For each listed vector, what no member of length 1 can exceed in its inner product with it."""
    centre = _directions(_directions(members).mean(axis=0, keepdims=True))[0]
    angle = lambda rows: np.arccos(np.clip(_directions(rows) @ centre, -1, 1))
    return np.linalg.norm(listed, axis=1) * np.cos(np.maximum(0, angle(listed) - angle(members).max()))


def _best(slot: np.ndarray, score: np.ndarray, id: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each slot, smaller ids first at ties, and each one's rank from 0."""
    order = np.lexsort((id, -score, slot))
    slot, score, id = slot[order], score[order], id[order]
    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
    kept = rank < count
    return slot[kept], score[kept], id[kept], rank[kept]


def _search(count: int, same_label: bool, scale: float):
    def search(members: pa.Table, listed: pa.Table) -> pa.Table:
        width = max(pc.max(pc.list_value_length(table["vector"])).as_py() or 0 for table in (members, listed))
        names = ["id", "positive_id", "positive_score"]
        if not members.num_rows or not listed.num_rows or not width:
            return pa.table([pa.array([], pa.int64())] * 5, [*names, "found_id", "score"])
        own, rows = (_matrix(table["vector"], width, scale) for table in (members, listed))
        bounds, lengths = _bounds(own, rows), np.linalg.norm(own, axis=1)
        order = np.argsort(-bounds, kind="stable")
        id, label, low, high = (members[name].to_numpy() for name in ("id", "label", "low", "high"))
        ids, labels = listed["id"].to_numpy(), listed["label"].to_numpy()
        needed, active = low.copy(), np.arange(len(own))  # no lower score can still matter
        found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for begin in range(0, len(order), STEP):
            reach = bounds[order[begin]] * lengths[active] * (1 + 1e-9) + 1e-6
            active = active[reach >= needed[active]]
            if not len(active):
                break
            step = order[begin : begin + STEP]
            scores = own[active] @ rows[step].T
            fits = (scores >= needed[active, None]) & (scores <= high[active, None]) & (id[active, None] != ids[step])
            slot, at = np.nonzero(fits & ((label[active, None] == labels[step]) == same_label))
            found = _best(np.append(found[0], active[slot]), np.append(found[1], scores[slot, at]), np.append(found[2], ids[step[at]]), count)
            full = found[3] == count - 1
            needed[found[0][full]] = found[1][full]
        largest = np.float64(2**63 - 1024)
        return pa.table([*(members[name].take(pa.array(found[0])) for name in names), pa.array(found[2]), pa.array(np.clip(found[1], -largest, largest).astype(np.int64))], [*names, "found_id", "score"])

    return search


def _nearest(centre: np.ndarray, scale: float):
    def scan(batches):
        for batch in batches:
            vectors = batch.column("vector")
            width = max(centre.shape[1], pc.max(pc.list_value_length(vectors)).as_py() or 0)
            scores = _directions(_matrix(vectors, width, scale))[:, : centre.shape[1]] @ centre.T
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"), "vector": vectors, "cluster": np.argmax(scores, axis=1).astype(np.int32)})

    return scan


def in_lists(anchors: DataFrame, scale: float) -> tuple[DataFrame, int]:
    """``anchors`` with the number of the list that each shares with others near it, and the number of lists."""
    sample = anchors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    width = pc.max(pc.list_value_length(sample)).as_py() or 0
    count = min(CENTRES, -(-anchors.count() // MEMBERS)) or 1
    centre = centres(_matrix(sample, width, scale), count) if len(sample) else np.zeros((1, width))
    kind = anchors.schema["vector"].dataType.simpleString()
    placed = map_batches(anchors.select("id", "label", "vector"), _nearest(centre, scale), f"id bigint, label bigint, vector {kind}, cluster int")
    sizes = {row["cluster"]: row["count"] for row in placed.groupBy("cluster").count().collect()}  # CENTRES rows at most
    first, lists, total = [], [], 0
    for cluster in range(count):
        first.append(total)
        lists.append(-(-sizes.get(cluster, 1) // MEMBERS))
        total += lists[-1]
    pick = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return placed.withColumn("list", pick(first) + F.pmod(F.xxhash64("id"), pick(lists)).cast("int")).drop("cluster"), total


def _top(members: DataFrame, rows: DataFrame, lists: int, blocks: int, count: int, same_label: bool, scale: float) -> DataFrame:
    """For each member, the ``count`` highest scores between its ``low`` and ``high``, ranked from 1."""
    left = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1))))
    found = left.groupBy("list", "block").cogroup(right.groupBy("list", "block")).applyInArrow(_search(count, same_label, scale), FOUND)
    order = Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: float = 0.5, high: float = 0.95, scale: float = 256,
    id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    Vectors are compared by the inner product of their components, each
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    ``positives`` other rows of its label that score highest with it.  Each
    positive has as negatives the ``negatives`` rows of other labels with the
    highest scores between ``low`` and ``high`` times the positive's.  Smaller
    ids come first at ties.

    ``id`` must be an integer.  Rows with a NULL id or label, or a NULL, empty
    or not finite vector or component, take no part.  Rows that share an id are
    one row, the one with the smallest label and vector.  Vectors of different
    lengths are compared as if the shorter ended in zeros.  Scores are exact up
    to 2**53.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)
    )
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = written(one.select("id", F.xxhash64("row.label").alias("label"), "row.vector", F.coalesce("row.is_anchor", F.lit(False)).alias("is_anchor")), "vectors")
    blocks = -(-rows.count() // LISTED) or 1
    anchors, lists = in_lists(rows.where("is_anchor"), scale)
    anchors, rows = written(anchors, "anchors"), rows.drop("is_anchor")

    none = F.lit(None).cast("bigint")
    members = anchors.select("*", none.alias("positive_id"), none.alias("positive_score"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    found = _top(members, rows, lists, blocks, positives, True, scale).select("id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # Bounds in whole hundredths are compared exactly: scores are integers.
    part = lambda share, rounded: rounded(F.col("positive_score").cast("double") * round(100 * share) / 100).cast("double")
    members = anchors.join(written(found, "positives"), "id").withColumn("low", part(low, F.ceil)).withColumn("high", part(high, F.floor))
    found = _top(members, rows, lists, blocks, negatives, False, scale)
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
