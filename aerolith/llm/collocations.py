"""Phrases whose words stand together more often than apart, by language.

Phrases are counted by length.  A phrase can only be frequent if the phrase
without its last word and the one without its first word are, so from one length
to the next a set of bits of a fixed size says what is worth counting; where
phrases share a bit, a few more are counted than need be.  Counts are exact:
words are numbered within a block of text, and phrases are compared by the
numbers of their words.

The counts of frequent phrases are then kept as two sorted streams: in prefix
order, under the words that a phrase begins with, and in suffix order, under
those that it ends with.  Merging each with the counts in lockstep gives how often
the left and the right part of a phrase occur, and how often its extensions by one
word do.  These are sort-merge joins, whose hot keys (a word that begins a third of
all phrases) Spark splits over several tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import stored

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one accounts for this share of its occurrences, in percent.
ABSORBED = 80
TOP = 2000
NO_LANGUAGE = "und"

#: Size of the set of frequent phrases that every task holds: 16 MB.
BITS = 1 << 27
#: Parts of a language's phrases that are ranked apart first.
_PARTS = 200
#: Bytes of text that are counted at once.
_BLOCK = 1 << 21

_COUNTS = "lang string, phrase string, n long"
#: What a byte is: part of a word, a blank between words, or the end of a piece.
_WORD, _BLANK, _END = range(3)
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _END
_GAP = re.compile(rb"[ \t.,;:!?\n-\r]")
_MORE_WORDS = re.compile(rb"(?:[^ \t.,;:!?\n-\r]*[ \t]+){%d}[^ \t.,;:!?\n-\r]*" % MAX_WORDS)


def _mix(values: np.ndarray, more: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + more
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts.cast(pa.binary()).to_pylist()), np.uint64, len(texts))


def _phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their first, second and further words."""
    phrases = words[0]
    for word in words[1:]:
        phrases = _mix(phrases, word)
    return phrases % np.uint64(BITS)


def _is_in(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    return bits[phrases >> np.uint64(3)] >> (phrases & np.uint64(7)).astype(np.uint8) & 1 > 0


def _to_bits(words: int):
    """The bit of each phrase, which has so many words."""
    def to_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _hashes(batch.column(0))
            parts = pc.split_pattern(batch.column(1), " ").flatten()
            hashes = [_mix(_hashes(parts[k::words]), langs) for k in range(words)]
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes(hashes).view(np.int64))], names=["bit"])

    return to_bits


def _frequent(counts: DataFrame, words: int) -> np.ndarray:
    """The set of counted phrases, which takes ``BITS`` bits however many there are."""
    rows = counts.select("lang", "phrase").mapInArrow(_to_bits(words), "bit long").groupBy(
        F.expr("bit div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(np.uint8)


def _blocks(texts: Iterable[tuple[bytes, int]]) -> Iterator[tuple[bytes, int, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: the bytes, how many of them count, and the first
    byte and language of each text.  A long text is cut between words, and the next
    few words follow so that phrases across the cut are complete."""
    held, langs, starts, size = [], [], [], 0
    for text, lang in chain(texts, [(None, 0)]):
        if held and (text is None or size + len(text) > _BLOCK):
            yield b"\n".join(held), size, np.array(starts), np.array(langs)
            held, langs, starts, size = [], [], [], 0
        if text is not None and len(text) > _BLOCK:
            at = 0
            while at < len(text):
                gap = _GAP.search(text, at + _BLOCK)
                end = gap.start() if gap else len(text)
                more = _MORE_WORDS.match(text, end)
                yield text[at:more.end() if more else len(text)], end - at, np.zeros(1, np.int64), np.array([lang])
                at = end
        elif text:
            held.append(text)
            langs.append(lang)
            starts.append(size)
            size += len(text) + 1


def _words(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a block, their first bytes, and the number of their piece."""
    data = np.frombuffer(block, np.uint8)
    kind = _KIND[data]
    inside = kind == _WORD
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, starts, np.searchsorted(np.flatnonzero(kind == _END), starts)


def _whole_phrases(piece: np.ndarray, words: int) -> np.ndarray:
    """Where so many words follow each other in a piece."""
    return np.flatnonzero(piece[:max(0, len(piece) - words + 1)] == piece[words - 1:])


def _count(words: int, bits: np.ndarray | None):
    """Counts of the phrases of so many words, block by block."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            texts = (text.as_py() for text in batch.column(1).cast(pa.binary()))
            for block, size, starts, langs in _blocks(zip(texts, names.indices.to_pylist())):
                found, first, piece = _words(block.lower())
                found = found.dictionary_encode()
                word = found.indices.to_numpy().astype(np.int64)
                lang = langs[np.searchsorted(starts, first, side="right") - 1].astype(np.int64)
                at = _whole_phrases(piece, words)
                if bits is not None:
                    hashes = _mix(_hashes(found.dictionary)[word], _hashes(names.dictionary)[lang])
                    known = _is_in(bits, _phrase_hashes([hashes[k:len(hashes) - words + 2 + k] for k in range(words - 1)]))
                    at = at[known[at] & known[at + 1]]
                at = at[first[at] < size]
                # Phrases are equal if their numbers are, which take in one word after another.
                phrase = lang[at] * len(found.dictionary) + word[at]
                for k in range(1, words):
                    if k > 1:
                        phrase = np.unique(phrase, return_inverse=True)[1]
                    phrase = phrase * len(found.dictionary) + word[at + k]
                _, example, times = np.unique(phrase, return_index=True, return_counts=True)
                example = at[example]
                parts = [found.dictionary.take(pa.array(word[example + k])) for k in range(words)]
                text = pc.binary_join_element_wise(*parts, b" ") if words > 1 else parts[0]
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(lang[example])), text.cast(pa.string()), pa.array(times, pa.int64())],
                    names=["lang", "phrase", "n"])

    return count


def phrase_counts(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n, words`` of every phrase that occurs ``min_count`` times
    or more in a language, and ``lang, n`` with the number of its words."""
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent, bits, totals = None, None, None
    for words in range(1, max_words + 1):
        counts = texts.mapInArrow(_count(words, bits), _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        if words == 1:
            counts = stored(counts, "word-counts")
            totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")), "words-by-language")
        counts = stored(counts.where(F.col("n") >= min_count), "phrase-counts")
        bits = _frequent(counts, words) if words < max_words else None
        counts = counts.withColumn("words", F.lit(words))
        frequent = counts if frequent is None else frequent.unionByName(counts)
    return frequent, totals


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, absorbed: int = ABSORBED,
                 top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    Words are compared with A-Z in lower case; blanks and tabs separate them, and
    no phrase goes beyond a line break or one of ``.,;:!?``.  A phrase of 2 to
    ``max_words`` words that occurs ``a`` times, ``min_count`` at least, is cut in
    two where its ``score``, 2,000,000 a / (l + r) rounded down, is lowest, at the
    first such place; ``l`` and ``r`` count its left and right part, and ``n`` all
    words of the language.  A phrase goes if a longer one that holds it occurs
    ``absorbed`` percent as often or more.  The ``top`` phrases by score, count and
    UTF-8 bytes are returned.

    Null texts count as empty, documents without a language as ``und``, repeated
    rows as often as they occur.  An empty table gives an empty table, and other
    columns play no part.
    """
    counts, totals = phrase_counts(documents, max_words, min_count)
    cuts = counts.where("words > 1").withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    prefix_order = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    suffix_order = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    cuts = cuts.join(prefix_order, ["lang", "left"]).join(suffix_order, ["lang", "right"])
    score = F.expr("cast(n AS decimal(20)) * 2000000 div cast(l + r AS decimal(20))")
    phrases = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    # Whatever holds a phrase and is about as frequent has an extension by one word in it that is, too.
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    extended = counts.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("extended"))
    kept = phrases.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.expr(f"extended IS NULL OR cast(extended AS decimal(20)) * 100 < cast(a AS decimal(20)) * {absorbed}"))

    # A language may have most phrases: the best of each of its parts come first.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
