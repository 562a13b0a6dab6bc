"""Token ids equal the tokenizer's, sequences are gapless, and few are used."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from aerolith.llm import packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def random_text(rng: random.Random, n: int) -> str:
    parts = ["the", "Élan", "I'm", "it's", "x\ny", "1234", "don't!", "日本", "🙂", "a,b", "--", "<|endoftext|>", "word"]
    gaps = [" "] * 20 + ["  ", "\n", " \n ", "\t", " "]
    return "".join(rng.choice(parts) + rng.choice(gaps[:20 if n % 2 else None]) for _ in range(n)).strip(" " * (n % 3))


def test_cached_ids_equal_the_tokenizer():
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoder, rng = tokens.Encoder(tokens.default_vocabulary(), tokens.SPECIAL), random.Random(1)
    plain = tokens.Encoder(tokens.default_vocabulary())
    long = [c * 1_000_000 for c in (" ", "\n", "-", "a", "\u3000")]
    texts = [random_text(rng, n % 40) for n in range(300)] + long + [f"a {c}b" for c in long[:2]] + ["<|endoftext|>", "a <|endoftext|> b"]
    for special in (False, True):
        reference.encode_special_tokens = not special
        for text in texts:
            ids = (encoder if special else plain).encode(text)
            assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode("<|endoftext|>"), "<u4").tolist() == [50256]


def test_plan_holds_every_piece_in_few_sequences():
    rng = np.random.default_rng(2)
    for n in (0, 1, 300, 2_000_000):
        counts = np.bincount(rng.integers(1, 1025, n), minlength=1025)
        counts[700] += n // 10
        groups = packing.plan_sequences(counts, 1024)
        held = Counter()
        for filling, k in groups:
            assert sum(s * t for s, t in filling.items()) <= 1024
            for s, t in filling.items():
                held[s] += k * t
        assert held == Counter({s: int(c) for s, c in enumerate(counts) if c})
        least = -(-int(counts @ np.arange(1025)) // 1024)
        assert sum(k for _, k in groups) <= 1.06 * least + 10


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    rows = [(i, random_text(rng, rng.choice([1, 5, 30, 200, 1500])), 5) for i in range(80)]
    rows += [(100, None, 5), (101, "", 5), (0, rows[0][1], 5), (None, "no id", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    got = [r.asDict() for r in packing.pack(df).collect()]
    encoder = tokens.Encoder(tokens.default_vocabulary(), tokens.SPECIAL)
    want = Counter()
    for i, text, _ in rows:
        ids = np.frombuffer(encoder.encode(text or ""), "<u4").tolist() + [2]
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[i, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r["length"] for r in got) / 1024 * 1.1 + 2
    assert packing.pack(df.limit(0)).collect() == []
