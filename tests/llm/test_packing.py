from __future__ import annotations

import os
import random

import numpy as np
import pytest
from corpus_rows import odd_texts, table, words
from tokenizers import Tokenizer

from kiln.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(300))) for i in range(80)] + odd_texts() + [(99, "a <|endoftext|> b")]
    pieces = packing.pack_documents(table(spark, rows), TOKENIZER, window=64).collect()
    windows, documents = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        documents.setdefault((p["doc_id"], p["doc_tokens"]), []).append((p["start"], ids))
    for spans in windows.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    sizes = [sum(length for _, length in w) for w in windows.values()]
    assert sum(s < 64 for s in sizes) <= 3  # one window per task
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text in set(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found = sorted(documents[doc, len(ids)], key=lambda p: p[0])
        copies = rows.count((doc, text))
        assert np.concatenate([f for _, f in found[::copies]]).tolist() == ids or copies > 1
        assert sum(len(f) for _, f in found) == copies * len(ids)


@pytest.mark.parametrize("text", [" " * 5000, "\n \t\n" * 500 + "x ", "don't I'll ½ Ⅷ 12ab_é   x", "^" * 3000, "'s's  's", "日本語 тест "])
def test_fast_ids_equal_the_tokenizer_file(text):
    encoder = packing.TextEncoder(TOKENIZER)
    assert encoder.encode(text) == encoder.reference.encode(text, add_special_tokens=False).ids


def test_level_has_the_smallest_sum_of_squares():
    packer, rng = packing.SumOfSquaresPacker(20), random.Random(4)
    for _ in range(400):
        size = rng.randrange(1, 20)
        options = {}
        for level in range(20 - size + 1):
            if level == 0 or packer.counts[level]:
                counts = packer.counts.copy()
                counts[level] -= level > 0
                counts[level + size] += level + size < 20
                options[level] = int((counts**2).sum())
        assert options[packer._level_for(size)] == min(options.values())
        packer.add((0, 0, np.zeros(size, "<u4"), size))


def test_lengths_that_do_not_fit_together_stay_bounded():
    packer = packing.SumOfSquaresPacker(100, max_partial=10)
    done = [w for i in range(1000) for w in packer.add((i, 0, np.zeros(60, "<u4"), 60))]
    assert packer.counts.sum() <= 10
    done += packer.finish()
    assert sum(len(p[2]) for w in done for p in w) == 60_000 and len(done) == 600


def test_empty_table(spark):
    assert packing.pack_documents(table(spark, odd_texts()).limit(0), TOKENIZER).count() == 0
