"""Exact search for the vectors with the largest inner product, in buckets of similar length.

An inner product is at most the product of the two lengths. So candidates are taken longest first, in
buckets, and a query's k-th best score so far says how small an angle a vector of the bucket must have
to matter (the bucket's local cosine threshold). By that threshold each query and bucket gets one of
three treatments:

- above 1, the bucket is skipped,
- a high threshold leaves only vectors whose largest coordinates lie close to the query's own, which
  sorted coordinates find,
- else the bucket's vectors that are long enough are all multiplied.

What remains is verified by its full product, so the result is exact.

Spark deals blocks of queries and shares of the candidates to tasks. A task holds one block of queries
and reads its candidates as a stream, so neither side ever has to fit one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscope.llm.store import map_batches

#: Most numbers in a task's block of queries; more queries make further blocks.
BLOCK_NUMBERS = 1 << 21
#: Most vectors in a bucket, and most products that are held at once.
BUCKET_ROWS, PRODUCTS = 2048, 1 << 20
#: From this local cosine threshold on, coordinates are compared before any product is computed.
NARROW = 0.85
#: Coordinates compared for it: those where the query is largest.
FOCUS = 3
#: Allowance for rounding in bounds on lengths and angles, never in scores.
SLACK = 1e-9


class Block:
    """A block of queries with the best candidates found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)
        self.seen = 0

    def add(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Take candidates, which come longest first. The first buckets are small: they only set thresholds."""
        lo = 0
        while lo < len(ids):
            hi = min(len(ids), lo + min(BUCKET_ROWS, max(4 * self.k, self.seen)))
            self._match(ids[lo:hi], vectors[lo:hi], lengths[lo:hi])
            self.seen += hi - lo
            lo = hi

    def _match(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        worst, most = self.scores[:, -1], self.lengths * lengths[0]
        cosine = np.divide(worst, most, out=np.full(len(worst), -np.inf), where=most > 0)
        within = worst <= most * (1 + SLACK)
        narrow = within & (cosine >= NARROW)
        parts = [*self._by_length(np.flatnonzero(within & ~narrow), vectors, lengths), *self._by_coordinate(np.flatnonzero(narrow), vectors, lengths, cosine)]
        for row, column, score in parts:
            new = (ids[column] != self.ids[row]) & (score >= self.scores[row, -1])
            self._keep(row[new], ids[column[new]], score[new])

    def _by_length(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Multiply the vectors that are long enough for the queries ``rows``."""
        worst, own = self.scores[rows, -1], self.lengths[rows]
        least = np.where((worst > 0) & (own > 0), worst / np.maximum(own, SLACK) * (1 - SLACK), 0)
        order = np.argsort(least)  # queries that need about the same length share a product
        step = max(1, PRODUCTS // len(vectors))
        for lo in range(0, len(rows), step):
            part = order[lo:lo + step]
            enough = np.searchsorted(-lengths, -least[part[0]], "right")
            product = self.vectors[rows[part]] @ vectors[:enough].T
            row, column = np.nonzero(product >= worst[part][:, None])
            yield rows[part[row]], column, product[row, column]

    def _by_coordinate(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, cosine: np.ndarray) -> Iterator[tuple]:
        """Verify the vectors that lie within the threshold's angle of the queries ``rows`` in each of the
        coordinates where the query is largest."""
        if not len(rows):
            return
        unit = vectors / np.maximum(lengths, SLACK)[:, None]
        query = self.vectors[rows] / self.lengths[rows][:, None]
        focus = np.argsort(-np.abs(query), axis=1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(query, focus, axis=1), -1, 1))
        reach = np.arccos(np.clip(cosine[rows], -1, 1))[:, None]
        low, high = np.cos(np.minimum(np.pi, angle + reach)) - SLACK, np.cos(np.maximum(0, angle - reach)) + SLACK
        step = max(1, PRODUCTS // len(vectors))
        for first in np.unique(focus[:, 0]).tolist():
            order = np.argsort(unit[:, first])
            value, alike = unit[order, first], np.flatnonzero(focus[:, 0] == first)
            for lo in range(0, len(alike), step):
                part = alike[lo:lo + step]
                start, end = np.searchsorted(value, low[part, 0], "left"), np.searchsorted(value, high[part, 0], "right")
                n = np.maximum(end - start, 0)
                row = np.repeat(part, n)
                column = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - start, n)]
                for k in range(1, focus.shape[1]):
                    near = unit[column, focus[row, k]]
                    near = (near >= low[row, k]) & (near <= high[row, k])
                    row, column = row[near], column[near]
                yield rows[row], column, np.einsum("ij,ij->i", self.vectors[rows[row]], vectors[column])

    def _keep(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Merge new candidates into the best of their queries."""
        if not len(row):
            return
        own = np.unique(row)
        held, place = np.nonzero(self.scores[own] > -np.inf)
        row, ids, score = np.append(own[held], row), np.append(self.found[own[held], place], ids), np.append(self.scores[own[held], place], score)
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])
        row, ids, score = row[new], ids[new], score[new]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.k
        self.scores[row[top], place[top]], self.found[row[top], place[top]] = score[top], ids[top]

    def result(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[row]), pa.array(self.found[row, place]), pa.array(self.scores[row, place].astype(np.int64))], ["query_id", "id", "score"])


def _matrix(numbers: pa.Array, width: int) -> np.ndarray:
    """Packed vectors as rows of a matrix, short ones filled up with zeros."""
    out = np.zeros((len(numbers), width))
    for row, value in zip(out, numbers, strict=True):
        own = np.frombuffer(value.as_buffer(), "<f8")
        row[:len(own)] = own
    return out


def _packed(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Id, length and packed numbers of each vector that has only finite numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, bounds = lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            sums = np.append(0, np.cumsum(values * values))
            parts = [values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.sqrt(sums[bounds[1:]] - sums[bounds[:-1]])), pa.array(parts, pa.binary())], ["id", "length", "numbers"])

    v = F.col(vector_column)
    usable = F.col(id_column).isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), v.cast("array<double>").alias("vector"))
    return map_batches(rows, pack, "id long, length double, numbers binary")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Equal scores are ordered by id.

    Both tables have an id (a whole number) and a vector of whole numbers, so that a product is the same
    in whatever order it is summed; results are exact while sums stay below 2^53. A query's own id is
    never among its results. Fewer candidates than ``k`` are all returned. A vector that is null or holds
    a null, NaN or infinite number takes no part, nor does a row without an id. A shorter vector counts as
    filled up with zeros. Rows that repeat an id and its vector count once. Empty tables give no rows.
    Other columns are not read and not returned."""
    spark = vectors.sparkSession
    asked, offered = _packed(queries, id_column, vector_column), _packed(vectors, id_column, vector_column)
    width = F.max(F.octet_length("numbers") / 8).cast("long")
    n, wide = asked.agg(F.count("*"), width).first()
    wide = max(wide or 0, offered.agg(width).first()[0] or 0, 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-n * wide // BLOCK_NUMBERS) or 1
    shares = -(-tasks // blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, rows, block = None, [], [], None
        for batch in batches:
            tiles, query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (query[1:] != query[:-1])) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)], strict=True):
                if lo == hi:
                    continue
                if tiles[lo] != tile:
                    if block:
                        yield block.result()
                    tile, ids, rows, block = tiles[lo], [], [], None
                own, vector = batch.column(2)[lo:hi].to_numpy(), _matrix(batch.column(4)[lo:hi], wide)
                if query[lo]:
                    ids.append(own)
                    rows.append(vector)
                elif ids:
                    block = block or Block(np.concatenate(ids), np.concatenate(rows), k)
                    block.add(own, vector, batch.column(3)[lo:hi].to_numpy())
        if block:
            yield block.result()

    block, share = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shares))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = asked.select("*", every(shares).alias("part")).select((block * shares + F.col("part")).cast("int").alias("tile"), F.lit(True).alias("query"), "id", "length", "numbers")
    offered = offered.select("*", every(blocks).alias("part")).select((F.col("part") * shares + share).cast("int").alias("tile"), F.lit(False).alias("query"), "id", "length", "numbers")
    dealt = asked.unionByName(offered).repartitionById(blocks * shares, "tile")
    dealt = dealt.sortWithinPartitions("tile", F.desc("query"), F.desc("length"))
    found = map_batches(dealt, search, "query_id long, id long, score long")
    best = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    top = found.withColumn("rank", best).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])
    return top.select("query_id", "rank", F.col("id").alias(id_column), "score")
