"""Dealing documents into shards of nearly equal size by a histogram sort.

Documents are ordered by a hashed key. To find the keys at which one shard ends and the next begins,
the exact bytes below candidate boundaries are counted over all partitions, and the candidates around
each boundary are refined until the size is within tolerance. Then the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscope.llm.store import stored

#: The lowest bits of a key come from the document's id, the 39 above them from its text. So equal
#: texts are neighbours, and a very large group of them can still be divided.
ID_BITS = 24
#: Each round looks at these many more bits of the key.
ROUNDS = (51, 39, 31, ID_BITS, 12, 0)
#: Rows are numbered in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20


def splitters(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """The smallest key of each shard but the first, and the sum of ``size``. ``tolerance`` is the
    error allowed for a boundary, as a share of a shard; a boundary inside one key can't be met."""
    found: dict[int, int] = {}
    inside: dict[int, tuple[int, int]] = {}  # of each open boundary: the bin that holds it, bytes below that
    total, last = 0, 63
    for shift in ROUNDS:
        bins = keys.withColumn("bin", F.shiftright("key", shift))
        if last < 63:
            bins = bins.where(F.shiftright("key", last).isin(sorted({bin for bin, _ in inside.values()})))
        # At most a few thousand bins for each boundary, whatever the number of rows.
        counted = sorted((r["bin"], r["size"], r["rows"]) for r in bins.groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
        if last == 63:
            total = sum(size for _, size, _ in counted)
            inside = dict.fromkeys(range(1, shards), (0, 0)) if total else {}
        for k, (outer, below) in list(inside.items()):
            aim = total * k / shards
            for bin, size, rows in counted:
                if bin >> (last - shift) != outer:
                    continue
                if below + size >= aim:
                    low, high = aim - below, below + size - aim
                    if min(low, high) <= tolerance * total / shards or rows == 1 or shift == 0:
                        found[k] = (bin + (high < low)) << shift
                        del inside[k]
                    else:
                        inside[k] = (bin, below)
                    break
                below += size
        last = shift
        if not inside:
            break
    return [found[k] for k in sorted(found)], total


def shard_evenly(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``shard`` (from 0) and ``slot`` (the row's place in its
    shard, gapless from 0).

    The shards' sizes, in bytes of UTF-8 text plus 1 per row, are as equal as whole documents allow:
    each boundary is off by at most ``tolerance`` of a shard or half a document. Equal texts share a
    shard unless a boundary must cut through their group. A null text has size 1. Rows that repeat
    another in id and text share its shard. An empty table gives no rows. Columns of the input that are
    already named ``shard`` or ``slot`` are replaced."""
    text, own = F.col(text_column), F.xxhash64(id_column, text_column)
    high = F.shiftrightunsigned(F.xxhash64(text_column), ID_BITS + 1)
    key = F.shiftleft(high, ID_BITS).bitwiseOR(own.bitwiseAND((1 << ID_BITS) - 1))
    keys = stored(docs.select(key.alias("key"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size")), "keys")
    limits, total = splitters(keys, shards, tolerance)
    blocks = 1 << min(ID_BITS, max(0, total // (shards * BLOCK_BYTES)).bit_length())

    def shard(key: Column) -> Column:
        return sum((F.when(key >= limit, 1).otherwise(0) for limit in limits), F.lit(0))

    def block(key: Column) -> Column:
        return key.bitwiseAND(blocks - 1)

    at = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = keys.groupBy(shard(F.col("key")).alias("shard"), block(F.col("key")).alias("block")).count()
    first = first.select("shard", "block", F.coalesce(F.sum("count").over(at), F.lit(0)).alias("first"))

    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*columns).alias("row"), key.alias("key"))
    rows = rows.select("row", "key", shard(F.col("key")).alias("shard"), block(F.col("key")).alias("block"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")) - 1)
    return numbered.join(first, ["shard", "block"]).select("row.*", "shard", (F.col("first") + F.col("number")).alias("slot"))
