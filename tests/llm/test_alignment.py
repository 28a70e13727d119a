import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from habitscope.llm import alignment, jobs
from tests.llm.samples import by_id, corpus, odd_texts, prose, texts_of


def byte_decoder() -> dict[str, int]:
    """The visible signs that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def plain(texts: dict) -> dict:
    """Both tokenizers over whole texts, and every pair of tokens compared step by step."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    decode = byte_decoder()
    found, linked = {}, Counter()
    for i, text in texts.items():
        found[i] = None
        if not text:
            continue
        whole = (" " + text).encode()
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        tokens = [[bytes(decode[c] for c in a.id_to_token(t)) for t in ids[0]], [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]]]
        if any(b"".join(t) != whole for t in tokens):
            continue
        links, groups, own, x, y, end_x, end_y = [], [], ([], []), 0, 0, 0, 0
        while x < len(ids[0]):
            links.append((ids[0][x], ids[1][y]))
            next_x, next_y = end_x + len(tokens[0][x]), end_y + len(tokens[1][y])
            if next_x <= next_y:
                own[0].append(ids[0][x])
                x, end_x = x + 1, next_x
            if next_y <= next_x:
                own[1].append(ids[1][y])
                y, end_y = y + 1, next_y
            if end_x == end_y:
                groups.append("|".join(",".join(map(str, side)) for side in own))
                own = ([], [])
        found[i] = (len(ids[0]), len(ids[1]), groups, links)
        linked.update(set(links))
    most = {}
    for (x, _), n in linked.items():
        most[x] = max(n, most.get(x, 0))
    return {i: (0, 0, 0, 0, 0, 0, "") if f is None else (f[0], f[1], len(f[2]), len(f[3]), sum(linked[p] == most[p[0]] for p in f[3]), sum(linked[p] for p in f[3]),
                hashlib.sha256(";".join(f[2]).encode()).hexdigest()) for i, f in found.items()}


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.mark.parametrize("source", ["odd", "table"])
def test_statistics_equal_a_plain_merge(spark, data_dir, monkeypatch, source):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 100_000)  # several blocks
    extra = [" ", "  x  y ", "a \n b\n", "\n", "x▁y", " ▁", "trailing   ", "\ttab", "café   　 wide", "<s> </s> <unk> <0x41>", "1,000,000.5%", prose(9, 500)]
    docs = corpus(spark, [*odd_texts(), *extra]) if source == "odd" else jobs.table(spark, str(data_dir / "sf0.001"), "documents")
    found = by_id(alignment.link_statistics(docs, jobs.ranks_file(), jobs.pieces_file()))
    want = plain(texts_of(docs))
    assert {i: tuple(r[c] for c in COLUMNS) for i, r in found.items()} == want


def test_groups_hold_all_tokens_in_order(spark):
    docs = corpus(spark, [None, "", "hello there"])
    found = by_id(alignment.aligned(docs, jobs.ranks_file(), jobs.pieces_file()))
    assert found[0]["groups"] == found[1]["groups"] == "" and found[0]["n_a"] == 0
    assert found[2]["n_groups"] == len(found[2]["groups"].split(";")) > 0
    assert alignment.link_statistics(docs.limit(0), jobs.ranks_file(), jobs.pieces_file()).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_pieces_do_not_depend_on_their_size(steps):
    pick = random.Random(steps)
    a, b = (np.array(sorted({*pick.sample(range(1, 300), n), 300})) for n in (80, 120))
    first, second, common = alignment.overlaps(a, b, steps)
    starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    want = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts_a[i] < b[j] and starts_b[j] < a[i]}
    assert len(first) == len(want) and set(zip(first.tolist(), second.tolist(), strict=True)) == want
    assert common.tolist() == sorted(set(a.tolist()) & set(b.tolist()))
