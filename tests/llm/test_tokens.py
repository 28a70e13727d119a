"""Token counts, packing and training order against the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitscope.llm import jobs, packing, token_counts, tokenizer, training_order, words
from habitscope.llm.binary_files import files_in
from tests.llm.samples import corpus, texts_of

RANKS = jobs.ranks_file()


def ids_by_tokenizer(plain: bool):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    if plain:
        found.encode_special_tokens = True
    return lambda text: found.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def reference():
    """Ids where control tokens written out in a text are ordinary text."""
    return ids_by_tokenizer(plain=True)


@pytest.fixture(scope="module")
def default_reference():
    return ids_by_tokenizer(plain=False)


def documents(spark, data_dir, source):
    return corpus(spark) if source == "odd" else jobs.table(spark, str(data_dir / "sf0.001"), "documents")


def test_piecewise_ids_equal_whole_text_ids(reference):
    texts = ["a" * 200 + " b", "x " * 9, "don't  's\n\n it's", "é  à b c", "a\x1c b\x85 c"]
    tokens = tokenizer.Encoder(RANKS)
    for _ in range(2):  # the second time from the table
        ids, at = tokens.encode(pa.array([*texts, None]))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [*map(reference, texts), []]


@pytest.mark.parametrize("text", ["it's  a b\n\nc\xa0 d é  水 x" * 40, "z" * 300, " " * 300, "ab " + "z" * 100 + " c", "\xa0 " * 50])
@pytest.mark.parametrize("size", [2, 3, 10, 64])
def test_long_texts_are_cut_where_pieces_start(text, size):
    data = np.frombuffer(text.encode(), np.uint8)
    whole = tokenizer.piece_starts(data, np.zeros(1, np.int64)).tolist()
    bounds = list(tokenizer.parts(data, size, window=5))
    assert [a for a, _ in bounds] == [0, *(b for _, b in bounds[:-1])] and bounds[-1][1] == len(data)
    assert [a + k for a, b in bounds for k in tokenizer.piece_starts(data[a:b], np.zeros(1, np.int64)).tolist()] == whole


def test_a_text_of_several_parts(reference):
    text = "".join(f"word{i % 977} it's,  " for i in range(400_000))
    assert len(text) > 2 * words.GROUP_BYTES
    ids, at = tokenizer.Encoder(RANKS).encode(pa.array(["a b", text, None]))
    assert ids[at[1]:at[2]].tolist() == reference(text) and at[2] == at[3]


def test_written_out_end_of_text_is_one_id_with_control(reference, default_reference):
    end = "<|endoftext|>"
    texts = [end, f"a {end} b", f"a  {end}  b\n{end}\n", f"x{end}{end}y", f"<{end}>", end[:-1], f"é{end}'s"]
    assert default_reference(end) == [50256]
    for control, wanted in ((True, default_reference), (False, reference)):
        ids, at = tokenizer.Encoder(RANKS, control).encode(pa.array([*texts, "<|endo", "ftext|>"]))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == [*map(wanted, texts), reference("<|endo"), reference("ftext|>")]


@pytest.mark.parametrize("source", ["odd", "table"])
def test_packed_pieces_rebuild_every_document(spark, data_dir, default_reference, source):
    docs = documents(spark, data_dir, source)
    pieces = packing.pack(docs, RANKS, length=64).orderBy("doc_id", "start").collect()
    texts, rebuilt, places = texts_of(docs), {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and p["start"] == len(rebuilt.setdefault(p["doc_id"], []))
        rebuilt[p["doc_id"]] += ids
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert rebuilt == {i: [*default_reference(t), 0] for i, t in texts.items()}
    assert all(p["doc_tokens"] == len(rebuilt[p["doc_id"]]) for p in pieces)
    for number, own in places.items():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) == 64 or number == max(places)
    assert sorted(places) == list(range(len(places)))


def test_piece_checksums(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    own = {(r["doc_id"], r["start"]): zlib.crc32(r["ids"]) for r in packing.pack(jobs.table(spark, folder, "documents"), RANKS).collect()}
    assert {(r["doc_id"], r["start"]): r["ids_crc32"] for r in jobs.corpus_packing(spark, folder).collect()} == own


@pytest.mark.parametrize("source", ["odd", "table"])
def test_counts_from_flat_files(spark, data_dir, reference, tmp_path, source):
    docs = documents(spark, data_dir, source)
    places = token_counts.write_flat_files(docs, RANKS, 50256, str(tmp_path / "flat"))
    files = files_in(spark, str(tmp_path / "flat"))
    counted = token_counts.count_tokens(files, 50256, tokenizer.id_type(RANKS), block=100)  # most documents run over several blocks
    found = places.join(counted.withColumn("name", F.substring_index("path", "/", -1)), ["name", "position"]).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len(reference(t)) for i, t in texts_of(docs).items()}
    assert len(found) == docs.count() == counted.count()


@pytest.mark.parametrize("kind", ["<u2", "<u4"])
@pytest.mark.parametrize("block", [1, 2, 3, 7, 1000])
def test_counts_in_plain_files_from_elsewhere(spark, tmp_path, kind, block):
    """Files without an index: an unfinished end, no end id at all, only end ids, a number cut off, nothing."""
    files = {"a b%20.bin": [5, 9, 9, 1, 2, 3, 9, 4], "b.bin": [7, 7, 7, 7], "c.bin": [9, 9, 9], "d.bin": [1] * 20 + [9], "e.bin": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, kind).tobytes() + b"\t" * (name == "d.bin"))
    wanted = []
    for name, ids in files.items():
        ends = [k for k, i in enumerate(ids) if i == 9]
        wanted += [(name, k, start, end - start) for k, (start, end) in enumerate(zip([0, *(e + 1 for e in ends)], ends, strict=False))]
    found = token_counts.count_tokens(files_in(spark, str(tmp_path)), 9, np.dtype(kind), block).collect()
    assert sorted((os.path.basename(r["path"]), r["position"], r["start"], r["n_tokens"]) for r in found) == wanted


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 64, 1000])
def test_order_is_a_permutation_that_depends_on_the_key(size):
    orders = [training_order.permuted(np.arange(size), size, key) for key in (1, 2)]
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert size < 64 or (orders[0] != orders[1]).any() and (np.diff(orders[0]) != 1).mean() > 0.9


def test_training_order_equals_a_plain_permutation_and_resumes(spark, reference, tmp_path):
    docs, path, width = corpus(spark).repartition(1).sortWithinPartitions("doc_id"), tmp_path / "shards", 32
    stream, owners = [], []
    for row in docs.collect():
        ids = [*reference(row["text"] or ""), 50256]
        stream += ids
        owners += [row["doc_id"]] * len(ids)
    missing = -len(stream) % width
    stream, owners = stream + [50256] * missing, owners + owners[-1:] * missing
    size = len(stream) // width
    wanted = [None] * size
    for number, slot in enumerate(training_order.permuted(np.arange(size), size, 3).tolist()):
        own = slice(number * width, (number + 1) * width)
        wanted[slot] = (stream[own], list(dict.fromkeys(owners[own])))

    training_order.write_shards(training_order.training_order(docs, RANKS, key=3, length=width, shard_sequences=50), str(path))
    rows = training_order.read_from(spark, str(path)).collect()
    assert [(r["slot"], r["shard"]) for r in rows] == [(k, k // 50) for k in range(size)]
    assert [(np.frombuffer(r["ids"], "<u2").tolist(), r["doc_ids"]) for r in rows] == wanted
    for slot in (49, 77, size - 1, size):
        assert training_order.read_from(spark, str(path), slot).collect() == rows[slot:]
    for slot in (0, 77, size - 1):  # what a reader without Spark does
        with open(path / f"shard-{slot // 50:08d}.bin", "rb") as shard:
            shard.seek(slot % 50 * width * 2)
            assert np.frombuffer(shard.read(width * 2), "<u2").tolist() == wanted[slot][0]


def test_empty_table(spark, tmp_path):
    docs = corpus(spark).limit(0)
    ordered = training_order.training_order(docs, RANKS, 1)
    assert packing.pack(docs, RANKS).count() == 0 == ordered.count()
    training_order.write_shards(ordered, str(tmp_path / "shards"))
    assert training_order.read_from(spark, str(tmp_path / "shards")).count() == 0
    (tmp_path / "flat").mkdir()
    assert token_counts.write_flat_files(docs, RANKS, 50256, str(tmp_path / "flat")).count() == 0
    assert token_counts.count_tokens(files_in(spark, str(tmp_path / "flat")), 50256, np.dtype("<u2")).count() == 0
