"""Word-level encoding against the tokenizers library, over texts made up for these tests."""

import hashlib
import os
import random
import struct
from dataclasses import replace

import pytest
from tokenizers import Tokenizer

from driftline.llm import token_columns, word_bpe
from driftline.llm.word_bpe import Lexicon, WordCoder, encode_words, read_merges

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None,
    "",
    " \n",
    "ΑΣ ΑΣΑ İstanbul ǅ é \x1c\x1d a\x85b <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 12345 ½ '' 'LL don'T",
    "日本語 ​﻿ 👍🏽 ﬁ ẞ K Å ࢏\U00010940a",
    "long" * 5000,
    "again and again " * 20000,
]


@pytest.fixture(scope="module")
def known():
    return Tokenizer.from_file(PATH)


def random_texts(n):
    rng = random.Random(2)
    ranges = [(32, 127), (32, 127), (32, 0x250), (32, 0x3000), (32, 0xD800), (0xE000, 0x1FFFF)]
    return ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randint(1, 30))) for _ in range(n)]


def test_equals_library_on_whole_texts(spark, known):
    texts = ODD + random_texts(300) + ["The the of nation's <|endoftext|> words", "The the of nation's <|endoftext|> words"]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    found = encode_words(frame, PATH, ("token_ids", "n_tokens", "ids_sha256", "decoded", "decoded_sha256")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        text = known.decode(ids, skip_special_tokens=False).encode()
        assert r.token_ids == ids and r.n_tokens == len(ids), ascii(r.text)[:200]
        assert bytes(r.decoded) == text and r.decoded_sha256 == hashlib.sha256(text).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()


def test_every_split_between_lexicon_and_merges_gives_the_same_ids(known, monkeypatch):
    monkeypatch.setattr(token_columns, "KNOWN_PIECES", 50)
    merges, texts = read_merges(PATH), random_texts(400) + [t or "" for t in ODD]
    words = sorted({w for t in texts for w in WordCoder(merges).split(t)} - set(merges.added), key=str.encode)
    for step in (1, 2, len(words)):
        lexicon = Lexicon.compiled((w.encode(), merges.merged(w.encode())) for w in words[::step])
        encoder = token_columns.Encoder(WordCoder(merges, lexicon))
        for i in range(0, len(texts), 37):
            for text, ids in zip(texts[i : i + 37], encoder.encode(texts[i : i + 37])):
                assert ids.tolist() == known.encode(text, add_special_tokens=False).ids


def test_a_merge_looks_only_at_its_neighbours():
    class Counted(dict):
        looks = 0

        def get(self, *args):
            self.looks += 1
            return super().get(*args)

    merges = read_merges(PATH)
    counted = replace(merges, merges=Counted(merges.merges))
    word = b"internationalization" * 4
    assert counted.merged(word) == merges.merged(word)
    assert counted.merges.looks < 3 * len(word)


def test_lexicon_shares_endings(tmp_path):
    words = sorted(f"{a}{b}tion".encode() for a in "abcdefgh" for b in "aeiou")
    lexicon = Lexicon.compiled((w, [i, i + 1]) for i, w in enumerate(words))
    assert len(lexicon.final) == 7
    lexicon.save(str(tmp_path / "words.npy"))
    mapped = Lexicon.mapped(str(tmp_path / "words.npy"))
    assert mapped.find(words).tolist() == list(range(len(words)))
    assert mapped.find([b"", b"aa", b"aation" * 2, b"xation", words[3]]).tolist() == [-1, -1, -1, -1, 3]


def test_no_rows(spark):
    assert encode_words(spark.createDataFrame([], "text string"), PATH).count() == 0


def test_small_counts_keep_results(spark, known, monkeypatch):
    monkeypatch.setattr(word_bpe, "COUNTED_WORDS", 4)
    monkeypatch.setattr(word_bpe, "LEXICON_WORDS", 3)
    text = "one two three four five six two <|endoftext|>"
    row = encode_words(spark.createDataFrame([(text,)], "text string"), PATH).first()
    assert row.token_ids == known.encode(text, add_special_tokens=False).ids
