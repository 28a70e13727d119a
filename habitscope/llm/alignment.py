"""Where the tokens of two tokenizers cover the same text, and which pairs of tokens go together.

Both tokenizers cut a text into tokens that end at certain bytes. Merging the two sorted lists of ends
tells which tokens overlap, and ends that both have in common close groups of tokens with equal text. The
merge is divided by its path: a binary search along each diagonal finds how far either list has got after
the same number of steps, so the pieces take equal work and none needs another. A group that runs over
the border of two pieces is put together from the ends in common.

How often a pair of tokens is linked across the corpus is counted by blocks of documents. A block asks
once for each pair that it has, not once for each link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm import words as W
from habitscope.llm.store import map_batches, stored
from habitscope.llm.tokenizer import ENTRIES, WIDTH, Encoder

#: Bytes of text in a block of documents, and steps of the merge in a piece.
BLOCK_BYTES, PIECE_STEPS = 2 << 20, 1 << 18
#: A pair of tokens in a block: how many documents link it, and its place among the block's pairs.
PAIR = np.dtype([("pair", "<u8"), ("docs", "<u4"), ("at", "<u4")])
#: What the whole corpus says of a pair: its documents, and whether no pair of the same A token has more.
TOTAL = np.dtype([("pair", "<u8"), ("docs", "<u8"), ("best", "?")])
ANSWER = np.dtype([("at", "<u4"), ("docs", "<u8"), ("best", "?")])

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteEncoder(Encoder):
    """Token ids by a file of ranks, and how many bytes each token has."""

    def __init__(self, path: str):
        super().__init__(path)
        self.token_sizes = np.array([len(self.encoding.decode_single_token_bytes(i)) for i in range(self.encoding.n_vocab)])


class PieceEncoder(Encoder):
    """Token ids by a sentencepiece model that knows bytes and adds a space before a text. Its pieces have
    white space only at their start, so texts can be cut there. The texts given here start with the space;
    what the model does not give back unchanged gets the id of the unknown token."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.token_sizes = np.array([len(t) for t in self.tokens])
        self.space, self.unknown = self.model.piece_to_id("▁"), self.model.unk_id()
        self.dtype = np.dtype("<u2" if len(pieces) < 1 << 16 else "<u4")
        self.keys, self.sizes, self.ids = np.zeros(ENTRIES, np.uint64), np.zeros(ENTRIES, np.uint8), np.zeros((ENTRIES, WIDTH), self.dtype)

    def encode_piece(self, text: str) -> list[int]:
        if text == " ":
            return [self.space]
        # The model adds a space: in place of the text's own, or else one that is dropped again.
        ids = self.model.encode(text[1:]) if text[0] == " " else self.model.encode(text)[1:]
        return ids if b"".join(self.tokens[i] for i in ids) == text.encode() else [self.unknown]


@lru_cache(maxsize=1)
def encoders(ranks: str, model: str) -> tuple[ByteEncoder, PieceEncoder]:
    """Both encoders of this Python worker."""
    return ByteEncoder(ranks), PieceEncoder(model)


def merge_path(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many items of each sorted list are among the first ``steps``, 2 * ``steps``, ... of both merged,
    equal ones of ``a`` first. Begins with 0 and ends with all."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The indices of all overlapping tokens, given where the tokens of ``a`` and ``b`` end, and the ends
    that both have."""
    found = [(np.zeros(0, np.int64),) * 3]
    at_a, at_b = merge_path(a, b, steps)
    for a0, a1, b0, b1 in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:], strict=True):
        own_a, own_b = a[a0:a1], b[b0:b1]
        # Each end closes one overlap: with the token of the other list that goes on there or ends too.
        into_b, into_a = b0 + np.searchsorted(own_b, own_a, "left"), a0 + np.searchsorted(own_a, own_b, "right")
        # The equal end of ``a`` comes first; it may be the last one of the piece before.
        common = (into_a > 0) & (a[into_a - 1] == own_b)
        found.append((np.append(np.arange(a0, a1), into_a[~common]), np.append(into_b, np.arange(b0, b1)[~common]), own_b[common]))
    first, second, common = map(np.concatenate, zip(*found, strict=True))
    return first, second, common


def _written(ids: np.ndarray, group: np.ndarray, close: str, width: int) -> np.ndarray:
    """Each id in decimal digits, filled up with zero bytes in front, and what follows it."""
    out = np.zeros((len(ids), width + 1), np.uint8)
    rest = ids.astype(np.int64)
    for k in range(width - 1, -1, -1):
        out[:, k] = np.where((rest > 0) | (k == width - 1), 48 + rest % 10, 0)
        rest //= 10
    last = np.ones(len(ids), bool)
    last[:-1] = group[1:] != group[:-1]
    out[:, width] = np.where(last, ord(close), ord(","))
    return out


def written_groups(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and how many bytes the tokens of either kind take."""
    width = len(str(max(ids_a.max(initial=0), ids_b.max(initial=0))))
    a, b = _written(ids_a, group_a, "|", width), _written(ids_b, group_b, ";", width)
    text = np.zeros((len(a) + len(b), width + 1), np.uint8)
    text[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = a
    text[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b
    return text[text > 0], (a > 0).sum(axis=1), (b > 0).sum(axis=1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    return total[bounds[1:]] - total[bounds[:-1]]


def align_texts(texts: pa.Array, a: ByteEncoder, b: PieceEncoder) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """For each text its counts and groups; then all links, as one number for the pair, and the text that
    each lies in."""
    texts = pc.if_else(pc.equal(texts, ""), None, pc.binary_join_element_wise(" ", texts, ""))
    (ids_a, at_a), (ids_b, at_b) = a.encode(texts), b.encode(texts)
    known = _sums(ids_b == b.unknown, at_b) == 0
    take_a, take_b = np.repeat(known, np.diff(at_a)), np.repeat(known, np.diff(at_b))
    n_a, n_b = np.where(known, np.diff(at_a), 0), np.where(known, np.diff(at_b), 0)
    ids_a, ids_b = ids_a[take_a], ids_b[take_b]
    ends_a, ends_b = np.cumsum(a.token_sizes[ids_a]), np.cumsum(b.token_sizes[ids_b])
    first, second, common = overlaps(ends_a, ends_b) if len(ids_a) else overlaps(ends_a[:0], ends_b[:0])
    row = np.repeat(np.arange(len(known)), n_a)
    link_row = row[first]
    group_a, group_b = np.searchsorted(common, ends_a, "left"), np.searchsorted(common, ends_b, "left")
    text, size_a, size_b = written_groups(ids_a, ids_b, group_a, group_b)
    size = _sums(size_a, np.append(0, np.cumsum(n_a))) + _sums(size_b, np.append(0, np.cumsum(n_b)))
    # The last sign of each text's groups is left out.
    ends = np.cumsum(size)
    inner = np.ones(len(text), bool)
    inner[ends[size > 0] - 1] = False
    offsets = np.append(0, np.cumsum(np.maximum(size - 1, 0))).astype(np.int64)
    groups = pa.LargeStringArray.from_buffers(len(known), pa.py_buffer(offsets), pa.py_buffer(text[inner])).cast(pa.string())
    n_groups = np.bincount(row[np.searchsorted(ends_a, common)], minlength=len(known))
    counts = dict(zip(COUNTS, map(pa.array, (n_a, n_b, n_groups, np.bincount(link_row, minlength=len(known)))), strict=True))
    return counts | {"groups": groups}, ids_a[first].astype(np.uint64) * np.uint64(len(b.tokens)) + ids_b[second], link_row


def aligned(docs: DataFrame, ranks: str, model: str, id_column: str = "doc_id", text_column: str = "text", links: bool = False) -> DataFrame:
    """The aligned tokens of each document: its id, how many tokens of either tokenizer it has (``n_a``,
    ``n_b``), ``n_groups``, ``n_links`` (overlapping pairs) and ``groups``, the token ids of each group as
    ``a1,a2|b1;a3|b2,b3``.

    A is a byte-level tokenizer's file of ranks, B a sentencepiece model; both read the text behind a space.
    Names of special tokens in a text are plain text. A null or empty text has no tokens, nor does one that
    B's tokens do not give back byte by byte. Repeated rows each get a row. Other columns of the input are
    not read and not returned.

    With ``links``, each row also has its ``block`` of documents and its links by place in the block's list
    of pairs, and each block has rows with that list, dealt by A token to ``bucket``."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        a, b = encoders(ranks, model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo, hi, *_ in W.text_groups(batch.column(1), BLOCK_BYTES):
                found, pair, row = align_texts(batch.column(1)[lo:hi], a, b)
                out = pa.table({"doc": batch.column(0)[lo:hi], **found})
                if links:
                    block += 1
                    out, pairs = _numbered(out, pair, row, len(b.tokens), buckets)
                    out = pa.concat_tables([out, pairs], promote_options="default").append_column("block", pa.array(np.full(len(out) + len(pairs), block)))
                yield from out.select(names).to_batches()

    rows = docs.select(id_column, text_column)
    schema = f"doc {rows.schema[0].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, groups string" + (", links binary, bucket int, pairs binary, block long" if links else "")
    names = [part.split()[0] for part in schema.split(", ")]
    found = map_batches(rows, align, schema)
    return found if links else found.withColumnRenamed("doc", id_column)


def _numbered(out: pa.Table, pair: np.ndarray, row: np.ndarray, n_b: int, buckets: int) -> tuple[pa.Table, pa.Table]:
    """Name the links of a block by place in the sorted list of its pairs, and pack that list by bucket."""
    key = pair * np.uint64(len(out)) + row.astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    in_doc, new = np.ones(len(key), bool), np.ones(len(key), bool)
    in_doc[1:], new[1:] = key[1:] != key[:-1], pair[order[1:]] != pair[order[:-1]]
    at = np.empty(len(key), np.uint32)
    at[order] = number = np.cumsum(new) - 1
    by_row = at[np.argsort(row, kind="stable")]
    bounds = np.append(0, np.cumsum(out["n_links"].to_numpy())).tolist()
    out = out.append_column("links", pa.array([by_row[x:y].tobytes() for x, y in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()))

    pairs = np.zeros(int(new.sum()), PAIR)
    pairs["pair"], pairs["docs"], pairs["at"] = pair[order[new]], np.bincount(number[in_doc], minlength=len(pairs)), np.arange(len(pairs))
    bucket = (W.mix(pairs["pair"] // np.uint64(n_b)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    some, first = np.unique(bucket[order], return_index=True)
    parts = [part.tobytes() for part in np.split(pairs[order], first[1:])] if len(some) else []
    return out, pa.table({"bucket": some, "pairs": pa.array(parts, pa.binary())})


def _totals(pairs: DataFrame, n_b: int) -> DataFrame:
    """Per bucket, each pair's documents in the whole corpus. Blocks are added up as they come."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[np.ndarray]) -> np.ndarray:
            found = np.concatenate(parts)
            pair, back = np.unique(found["pair"], return_inverse=True)
            out = np.zeros(len(pair), TOTAL)
            out["pair"] = pair
            np.add.at(out["docs"], back, found["docs"].astype(np.uint64))
            return out

        held: dict[int, list[np.ndarray]] = {}
        waiting: dict[int, int] = {}
        for batch in batches:
            for bucket, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = held.setdefault(bucket, [np.zeros(0, TOTAL)])
                new = np.frombuffer(value.as_buffer(), PAIR)
                own.append(new[["pair", "docs"]].astype([("pair", "<u8"), ("docs", "<u8")]))
                waiting[bucket] = waiting.get(bucket, 0) + len(new)
                if waiting[bucket] > max(1 << 16, 2 * len(own[0])):
                    held[bucket], waiting[bucket] = [merged([p[["pair", "docs"]] for p in own])], 0
        for bucket, parts in held.items():
            found = merged([p[["pair", "docs"]] for p in parts])
            token = found["pair"] // np.uint64(n_b)
            first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            most = np.maximum.reduceat(found["docs"], first)
            found["best"] = found["docs"] == np.repeat(most, np.diff(np.append(first, len(found))))
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["bucket", "totals"])

    return map_batches(pairs.select("bucket", "pairs").repartition("bucket"), add, "bucket int, totals binary")


def _answers(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """What the corpus says of each block's pairs."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            blocks, parts = [], []
            for block, value in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                if block is None:
                    known = np.frombuffer(value.as_buffer(), TOTAL)
                    continue
                own = np.frombuffer(value.as_buffer(), PAIR)
                about, out = known[np.searchsorted(known["pair"], own["pair"])], np.zeros(len(own), ANSWER)
                out["at"], out["docs"], out["best"] = own["at"], about["docs"], about["best"]
                blocks.append(block)
                parts.append(out.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(parts, pa.binary())], ["block", "answer"])

    both = totals.select("bucket", F.lit(None).cast("long").alias("block"), F.col("totals").alias("value")).unionByName(pairs.select("bucket", "block", F.col("pairs").alias("value")))
    return map_batches(both.repartition("bucket").sortWithinPartitions("bucket", F.asc_nulls_first("block")), answer, "block long, answer binary")


def link_statistics(docs: DataFrame, ranks: str, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document the counts of ``aligned``, ``groups_sha256`` (of its groups; empty without tokens),
    and how its links fare in the corpus. A pair's count is the number of documents that link it;
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is how many links have the highest
    count of their A token. Odd rows are treated as in ``aligned``."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.when(F.col("n_a") == 0, ""))
    found = stored(aligned(docs, ranks, model, id_column, text_column, links=True).withColumn("groups", digest), "alignment")
    pairs, rows = found.where("bucket is not null"), found.where("bucket is null")
    n_b = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    answers = _answers(pairs, _totals(pairs, n_b))
    columns = ["doc", *COUNTS, "groups", "links"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answer, table = None, [], np.zeros(0, ANSWER)
        for batch in batches:
            asks = batch.column("answer").is_null().to_numpy(zero_copy_only=False)
            docs_, best = np.zeros(len(asks), np.int64), np.zeros(len(asks), np.int64)
            for k, (own, links) in enumerate(zip(batch.column("block").to_pylist(), batch.column("links"), strict=True)):
                if own != block:
                    block, answer, table = own, [], None
                if not asks[k]:
                    answer.append(np.frombuffer(batch.column("answer")[k].as_buffer(), ANSWER))
                    continue
                if table is None:
                    parts = np.concatenate([np.zeros(0, ANSWER), *answer])
                    table, answer = np.zeros(len(parts), ANSWER), []
                    table[parts["at"]] = parts
                about = table[np.frombuffer(links.as_buffer(), "<u4")]
                docs_[k], best[k] = about["docs"].sum(), about["best"].sum()
            kept = pa.array(asks)
            out = [*(batch.column(c) for c in ("doc", *COUNTS)), pa.array(best), pa.array(docs_), batch.column("groups")]
            yield pa.RecordBatch.from_arrays(out, ["doc", *COUNTS, "n_best", "count_sum", "groups_sha256"]).filter(kept)

    both = answers.unionByName(rows.select("block", *columns), allowMissingColumns=True)
    dealt = both.repartition("block").sortWithinPartitions("block", F.desc(F.isnotnull("answer")))
    kind = rows.schema["doc"].dataType.simpleString()
    result = map_batches(dealt, score, f"doc {kind}, {', '.join(f'{c} long' for c in COUNTS)}, n_best long, count_sum long, groups_sha256 string")
    return result.withColumnRenamed("doc", id_column)
