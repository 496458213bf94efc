"""Word-level BPE with a lexicon: frequent words are looked up, all others merged exactly.

The lexicon is a minimal acyclic transducer.  Words that end alike share states, and each
transition carries a number; their sum along a word is the word's place in a table of token ids.
It is kept in one flat file that all Python workers of a machine map into memory.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.token_columns import token_columns
from driftline.llm.tokens import slices

#: Words in the lexicon.
LEXICON_WORDS = 100_000
#: Distinct words that a task counts at once; beyond these it forgets the rarest half.
COUNTED_WORDS = 300_000
#: Pieces of lower-case text: contractions, letters, single digits, other marks.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Letters and numbers that Unicode got after version 16, as code points.  Tokenizers built for that version take them for marks.
NEWER_RANGES = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_ranges = [[chr(int(end, 16)) for end in r.split("-")] for r in NEWER_RANGES.split()]
NEWER = frozenset(chr(c) for r in _ranges for c in range(ord(r[0]), ord(r[-1]) + 1))
_newer = "[" + "".join("-".join(r) for r in _ranges) + "]"
SPLIT_WITH_NEWER = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--{_newer}]+|[\p{{N}}--{_newer}]|[^\p{{White_Space}}[[\p{{L}}\p{{N}}]--{_newer}]]+")


#: Words of more bytes are merged with a queue.
LONG_WORD = 100
#: Rank of a pair that never merges.
NO_MERGE = 1 << 40


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass(frozen=True)
class WordMerges:
    """Ranks of token pairs, the token that each rank makes, and the tokens of each byte within and at the end of a word."""

    merges: dict[tuple[int, int], int]
    made: list[int]
    inner: list[int]
    last: list[int]
    tokens: list[str]
    added: dict[str, int]

    def merged(self, word: bytes) -> list[int]:
        """Ids of one word: the lowest-ranked pair merges next, the first of equal ones."""
        ids = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        if len(ids) > LONG_WORD:
            return self._merged_long(ids)
        rank, made = self.merges.get, self.made
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NO_MERGE:
            i = ranks.index(best)
            ids[i] = new = made[best]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], new), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((new, ids[i + 1]), NO_MERGE)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible merges, in time that grows little faster than the word."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(self.merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            best, i, pair = heapq.heappop(queue)
            right = after[i]
            if right == end or (ids[i], ids[right]) != pair:
                continue
            ids[i], ids[right] = self.made[best], -1
            after[i] = following = after[right]
            if following < end:
                before[following] = i
            for a, b in ((before[i], i), (i, following)):
                if a >= 0 and b < end and (ids[a], ids[b]) in self.merges:
                    heapq.heappush(queue, (self.merges[ids[a], ids[b]], a, (ids[a], ids[b])))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=1)
def read_merges(path: str) -> WordMerges:
    """Read a tokenizer file: vocabulary, merges in order of rank, and added tokens."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    vocabulary, end = whole["model"]["vocab"], whole["model"]["end_of_word_suffix"]
    added = {t["content"]: t["id"] for t in whole["added_tokens"]}
    tokens = [""] * (max(*vocabulary.values(), *added.values()) + 1)
    for token, i in [*vocabulary.items(), *added.items()]:
        tokens[i] = token
    merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(whole["model"]["merges"])}
    made = [vocabulary[a + b] for a, b in whole["model"]["merges"]]
    letters = byte_letters()
    return WordMerges(merges, made, [vocabulary[x] for x in letters], [vocabulary[x + end] for x in letters], tokens, added)


@dataclass(frozen=True)
class Lexicon:
    """The transducer's transitions sorted by (state, byte), and the ids of word n between two bounds."""

    transitions: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def compiled(cls, words: Iterable[tuple[bytes, list[int]]]) -> Lexicon:
        """Build the minimal automaton from distinct words in byte order, merging equal states as soon as they are complete."""
        register: dict[tuple, int] = {}
        states: list[tuple] = []  # (words accepted from here, is final, transitions)
        path: list[list] = [[False, []]]  # of the latest word: is final, transitions; the last transition leads on
        previous, ids = b"", []

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, transitions = path.pop()
                key = (final, tuple(transitions))
                if key not in register:
                    register[key] = len(states)
                    states.append((final + sum(states[t][0] for _, t in transitions), *key))
                path[-1][1].append((previous[len(path) - 1], register[key]))

        for word, tokens in words:
            common = len(os.path.commonprefix([previous, word]))
            close(common)
            path += [[False, []] for _ in range(len(word) - common)]
            path[-1][0] = True
            previous = word
            ids.append(tokens)
        close(0)
        root = path[0]
        states.append((len(ids), root[0], tuple(root[1])))
        rows = []
        for state, (_, final, transitions) in enumerate(states):
            before = int(final)
            for byte, target in transitions:
                rows.append((state << 8 | byte, target, before))
                before += states[target][0]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        bounds = np.cumsum([0, *map(len, ids)])
        return cls(*table.T, np.array([s[1] for s in states], np.int64), bounds, np.array([i for tokens in ids for i in tokens], np.int64))

    def save(self, path: str) -> None:
        parts = (self.transitions, self.targets, self.outputs, self.final, self.bounds, self.ids)
        np.save(path, np.concatenate([np.array([len(x) for x in parts]), *parts]))

    @classmethod
    def mapped(cls, path: str) -> Lexicon:
        """The lexicon in a file, read only where it is looked at."""
        flat = np.load(path, mmap_mode="r")
        return cls(*np.split(flat[6:], np.cumsum(flat[:5])))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take their next step together."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        starts = np.cumsum(sizes) - sizes
        number = np.zeros(len(words), np.int64)
        state = np.full(len(words), len(self.final) - 1)
        going = np.arange(len(words)) if len(self.transitions) else np.arange(0)
        number[sizes == 0] = -1
        if not len(going):
            return np.full(len(words), -1)
        step = 0
        while len(going := going[sizes[going] > step]):
            wanted = state[going] << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(self.transitions, wanted), len(self.transitions) - 1)
            found = self.transitions[at] == wanted
            number[going[~found]] = -1
            going, at = going[found], at[found]
            number[going] += self.outputs[at]
            state[going] = self.targets[at]
            step += 1
        return np.where((number >= 0) & (self.final[state] == 1), number, -1)


class WordCoder:
    """Splits, encodes and decodes texts as the tokenizer file says."""

    def __init__(self, merges: WordMerges, lexicon: Lexicon | None = None) -> None:
        self.merges, self.lexicon = merges, lexicon or Lexicon.compiled([])
        longest = sorted(merges.added, key=len, reverse=True)
        self.added = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    def split(self, text: str) -> list[str]:
        """Pieces of the composed, lower-case text; added tokens are found before and stay whole."""
        parts = self.added.split(text) if self.added else [text]
        pieces = []
        for i, part in enumerate(parts):
            if i % 2:
                pieces.append(part)
            elif part:  # each letter is lowered by itself: a capital sigma never becomes a final one
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pieces += (SPLIT if NEWER.isdisjoint(plain) else SPLIT_WITH_NEWER).findall(plain)
        return pieces

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [p.encode() for p in pieces]
        numbers = self.lexicon.find(words)
        unseen = np.flatnonzero(numbers < 0)
        added, merged = self.merges.added, self.merges.merged
        own = [[added[pieces[i]]] if pieces[i] in added else merged(words[i]) for i in unseen.tolist()]
        # a table of ids with those of the unseen words after the lexicon's
        table = np.concatenate([self.lexicon.ids, np.array([i for tokens in own for i in tokens], np.int64)])
        ends = np.concatenate([self.lexicon.bounds, len(self.lexicon.ids) + np.cumsum([len(tokens) for tokens in own], dtype=np.int64)])
        numbers[unseen] = len(self.lexicon.bounds) - 1 + np.arange(len(unseen))
        sizes = np.diff(ends)[numbers]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return table[np.repeat(ends[numbers] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens as the vocabulary spells them, with spaces between: the file names no decoder."""
        return " ".join(map(self.merges.tokens.__getitem__, ids.tolist())).encode()


def _frequent_pieces(batches: Iterator[pa.RecordBatch], name: str, text: str) -> Iterator[pa.RecordBatch]:
    coder, counts = WordCoder(read_merges(SparkFiles.get(name))), Counter()
    for part in (part for batch in batches for part in slices(batch, text)):
        for x in part.column(text).to_pylist():
            counts.update(coder.split(x or ""))
        if len(counts) > COUNTED_WORDS:
            counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
    found = [(w, n) for w, n in counts.most_common(LEXICON_WORDS) if w not in coder.merges.added]
    yield pa.record_batch({"word": pa.array([w for w, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())})


def _word_ids(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    merges = read_merges(SparkFiles.get(name))
    for batch in batches:
        words = [w.encode() for w in batch.column("word").to_pylist()]
        yield pa.record_batch({"word": pa.array(words, pa.binary()), "ids": pa.array([merges.merged(w) for w in words], pa.list_(pa.int32()))})


def build_lexicon(docs: DataFrame, tokenizer_path: str, text: str = "text") -> str:
    """Compile the most frequent words of all texts; returns the name of the file that Spark hands out.

    Which words are in it changes the speed of encoding, never its result.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    counted = docs.select(text).mapInArrow(lambda b: _frequent_pieces(b, name, text), "word string, n long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(LEXICON_WORDS)
    words = frequent.select("word").repartition(spark.sparkContext.defaultParallelism).mapInArrow(lambda b: _word_ids(b, name), "word binary, ids array<int>")
    lexicon = Lexicon.compiled(sorted((bytes(r.word), r.ids) for r in words.collect()))
    folder = os.path.join(SparkFiles.getRootDirectory(), f"lexicon-{uuid.uuid4().hex}")  # Spark serves it from here and removes it
    os.makedirs(folder)
    path = os.path.join(folder, f"{os.path.basename(folder)}.npy")
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_words(docs: DataFrame, tokenizer_path: str, kinds: tuple[str, ...] = ("token_ids",), text: str = "text") -> DataFrame:
    """``docs`` with token ids of the whole texts, or what ``token_columns`` derives from them.

    ``tokenizer_path`` is a tokenizer file on the driver.  Texts are composed (NFC) and lower-cased,
    white space goes, and added tokens in a text are taken as such.  Null and empty texts get no
    ids.  Rows and all other columns stay; columns named in ``kinds`` are replaced.
    """
    lexicon, name = build_lexicon(docs, tokenizer_path, text), os.path.basename(tokenizer_path)
    return token_columns(docs, lambda: WordCoder(read_merges(SparkFiles.get(name)), Lexicon.mapped(SparkFiles.get(lexicon))), kinds, text)
