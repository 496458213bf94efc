"""Phrases whose words stand together far more often than apart, mined relation by relation.

The occurrences of all frequent phrases of one length form a relation of (place, phrase), sorted by
place and stored.  Joining it with itself at the next place in the same piece of text gives the
occurrences of phrases one word longer.  These are counted over the whole corpus, and only those of
frequent phrases are stored for the next length.  A count names a text in which the phrase stands, by a
mark, so that the phrase's words are written there and not by every task that meets it.

Words and phrases are 64-bit hashes, which take in the language.  Places follow each other without
a gap only within one piece, so a border between pieces or texts never joins.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.storage import stored
from driftline.llm.tokens import Words, mix, slices, words

#: Language of texts that name none.
UNKNOWN = "und"
#: Occurrences in one stored row.  Spark hands thousands of rows to Python at once, so they are short.
ROW_ITEMS = 512
#: Stored rows, and counted phrases, that are handled at once.
ROWS_AT_ONCE, PHRASES_AT_ONCE = 1000, 1 << 16
#: Bytes of text that are split into words at once.
TEXT_BYTES = 1 << 19
#: Distinct phrases counted in a task before it passes the counts on.
TALLY_ITEMS = 400_000
#: Bits of the largest filter that is broadcast (64 MB), and bits for each frequent phrase below that.
FILTER_BITS, BITS_EACH = 1 << 29, 16
#: Bits in one value of Spark's bitmap functions.
PAGE_BITS = 1 << 15
#: Marks of texts or stored rows.  A count carries one, so that few tasks describe a phrase.
MARKS = 256
#: Parts that a language's phrases are ranked in before they are ranked together.
RANK_PARTS = 64

BORDER = np.zeros(256, bool)
BORDER[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BORDER.copy()
SEPARATORS[[0x20, 0x09]] = True


@dataclass(frozen=True)
class Occurrences:
    """Phrases by place; ``heads`` and ``tails`` are each phrase without its last and first word.

    ``marks`` are small numbers that tell the texts, or stored rows, of the occurrences apart.
    """

    places: np.ndarray
    phrases: np.ndarray
    marks: np.ndarray
    heads: np.ndarray | None = None
    tails: np.ndarray | None = None

    def where(self, kept: np.ndarray) -> Occurrences:
        parts = (x if x is None else x[kept] for x in (self.places, self.phrases, self.marks, self.heads, self.tails))
        return Occurrences(*parts)


@dataclass(frozen=True)
class Filter:
    """Which phrases may be frequent: lets all frequent ones pass, and a few others.

    Its size is bounded.  What passes in error costs work but no exactness: no longer phrase around
    it can be frequent, and every count is compared with the limit itself.
    """

    bits: np.ndarray

    def passes(self, phrases: np.ndarray) -> np.ndarray:
        last = np.int64(len(self.bits) * 8 - 1)
        found = np.ones(len(phrases), bool)
        for slot in (phrases & last, (phrases >> np.int64(32)) & last):
            found &= (self.bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        return found


def _marks(phrases: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A mark for each phrase: the same for all between two bounds, and made from them alone."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(phrases.view(np.uint64))])[bounds]
    return np.repeat((mix(np.diff(sums)) % np.uint64(MARKS)).view(np.int64), np.diff(bounds))


def marked(phrases: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Phrase and mark as one value."""
    return phrases ^ marks ^ (marks << np.int64(32))


def frequent_filter(counts: DataFrame) -> Filter:
    """The filter for the column ``phrase`` of ``counts``, built by Spark page by page."""
    wanted = max(PAGE_BITS, min(FILTER_BITS, BITS_EACH * counts.count()))
    size = 1 << (wanted - 1).bit_length()
    slots = F.explode(F.array(*(F.shiftright("phrase", n).bitwiseAND(F.lit(size - 1)) for n in (0, 32))))
    pages = counts.select(slots.alias("slot")).groupBy(F.shiftright("slot", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % PAGE_BITS).alias("bits"))
    bits = np.zeros((size // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for row in pages.collect():
        bits[row.page] = np.frombuffer(row.bits, np.uint8)
    return Filter(bits.ravel())


def _language_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    known = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(known, np.uint64)[coded.indices.to_numpy()]


@dataclass(frozen=True)
class TextWords(Occurrences):
    """Single words, which know their text and language."""

    found: Words | None = None
    languages: pa.Array | None = None

    def by_language(self) -> dict[str, int]:
        coded = self.languages.dictionary_encode()
        sizes = np.bincount(coded.indices.to_numpy(), self.found.counts)
        return {name: int(n) for name, n in zip(coded.dictionary.to_pylist(), sizes) if n}

    def described(self, at: np.ndarray) -> pa.RecordBatch:
        """Hash, language and lower-case text of the words at these positions."""
        data = self.found.data.tobytes()
        texts = pa.array([data[a:b] for a, b in zip(self.found.starts[at].tolist(), self.found.ends[at].tolist())], pa.binary())
        languages = self.languages.take(pa.array(np.searchsorted(self.found.bounds, at, "right") - 1))
        return pa.record_batch({"phrase": self.phrases[at], "lang": languages, "word": pc.ascii_lower(texts.cast(pa.string()))})


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[TextWords]:
    """All words, some texts at a time."""
    for part in (part for batch in batches for part in slices(batch, "text", TEXT_BYTES)):
        languages = part.column("lang")
        found = words(part.column("text"), SEPARATORS)
        rows = found.rows
        borders = np.cumsum(BORDER[found.data], dtype=np.int64)
        places = np.arange(len(rows)) + rows + (borders[found.starts] if len(rows) else 0)
        phrases = mix(found.hashes ^ _language_hashes(languages)[rows]).view(np.int64)
        yield TextWords(places, phrases, _marks(phrases, found.bounds), found=found, languages=languages)


def _joined(relation: Occurrences) -> Occurrences:
    """Occurrences one word longer: each with the one at the next place of the same piece."""
    at = np.flatnonzero(np.diff(relation.places) == 1)
    heads, tails = relation.phrases[at], relation.phrases[at + 1]
    phrases = mix(mix(heads.view(np.uint64)) + tails.view(np.uint64)).view(np.int64)
    return Occurrences(relation.places[at], phrases, relation.marks[at], heads, tails)


def _read_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for part in (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, len(batch), ROWS_AT_ONCE)):
        steps, phrases = (part.column(c).flatten().to_numpy() for c in ("steps", "phrases"))
        bounds = np.append(0, np.cumsum(part.column("phrases").value_lengths().to_numpy()))
        yield Occurrences(np.cumsum(steps, dtype=np.int64), phrases, _marks(phrases, bounds))


def _relation_rows(relation: Occurrences) -> pa.RecordBatch:
    """Stored form: phrases in order of place, with the step from the place before (2 for any gap).

    A row goes on to the end of its piece, so that no phrase is cut.
    """
    steps = np.minimum(np.diff(relation.places, prepend=-2), 2).astype(np.int8)
    gaps = np.append(np.flatnonzero(steps == 2), len(steps))
    cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(0, len(steps) + ROW_ITEMS, ROW_ITEMS).clip(max=len(steps)))]).astype(np.int32)
    return pa.record_batch({"steps": pa.ListArray.from_arrays(cuts, steps), "phrases": pa.ListArray.from_arrays(cuts, relation.phrases)})


class _Tally:
    """Counts of distinct phrases, each with a mark it occurs at, passed on when they become many.

    A row has ``a``: the count times ``MARKS``, plus the mark.
    """

    def __init__(self) -> None:
        self.phrases, self.counts, self.marks = [], [], []
        self.held = self.settled = 0

    def add(self, relation: Occurrences) -> Iterator[pa.RecordBatch]:
        found, at, counts = np.unique(relation.phrases, return_index=True, return_counts=True)
        self.phrases.append(found)
        self.counts.append(counts)
        self.marks.append(relation.marks[at].astype(np.uint8))
        self.held += len(found)
        if self.held > max(TALLY_ITEMS // 2, 2 * self.settled):
            self._settle()
            if self.settled > TALLY_ITEMS:
                yield from self.rows()

    def _settle(self) -> None:
        phrases = np.concatenate(self.phrases)
        order = np.argsort(phrases, kind="stable")
        phrases, counts = phrases[order], np.concatenate(self.counts)[order]
        first = np.flatnonzero(np.diff(phrases, prepend=phrases[0] ^ 1))
        self.phrases, self.counts = [phrases[first]], [np.add.reduceat(counts, first)]
        self.marks = [np.concatenate(self.marks)[order[first]]]
        self.held = self.settled = len(first)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            self._settle()
            for part in (slice(i, i + PHRASES_AT_ONCE) for i in range(0, self.held, PHRASES_AT_ONCE)):
                yield pa.record_batch({"phrase": self.phrases[0][part], "a": self.counts[0][part] * MARKS + self.marks[0][part]})
        self.__init__()


class _Seen:
    """Tells which phrases a task meets for the first time, so that each is described once."""

    def __init__(self) -> None:
        self.known = np.zeros(0, np.int64)

    def first(self, phrases: np.ndarray) -> np.ndarray:
        found, at = np.unique(phrases, return_index=True)
        new = np.isin(found, self.known, assume_unique=True, invert=True)
        self.known = found if len(self.known) > TALLY_ITEMS else np.concatenate([self.known, found[new]])
        return at[new]


RELATION = "steps array<tinyint>, phrases array<bigint>"


def _with_nulls(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    columns = [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


_COUNTS = pa.schema([("phrase", pa.int64()), ("lang", pa.string()), ("a", pa.int64())])
_LISTS = [("steps", pa.list_(pa.int8())), ("phrases", pa.list_(pa.int64()))]
_WORD_ROWS = pa.schema([*_LISTS, ("phrase", pa.int64()), ("lang", pa.string()), ("word", pa.string())])
_PHRASE_ROWS = pa.schema([*_LISTS, ("phrase", pa.int64()), ("head", pa.int64()), ("tail", pa.int64())])


def _summed() -> list[Column]:
    """Sum of the counts of a phrase, and one of its marks."""
    return [F.expr(f"sum(a div {MARKS})").alias("a"), F.expr(f"max(a % {MARKS})").alias("mark")]


def _described_filter(counts: DataFrame) -> Filter:
    """The filter for the phrases of ``counts`` where they have their mark."""
    return frequent_filter(counts.select(F.col("phrase").bitwiseXOR(F.col("mark")).bitwiseXOR(F.shiftleft("mark", 32)).alias("phrase")))


def _frequent(counted: DataFrame, least: int, length: int) -> DataFrame:
    # tasks have summed their counts already: rows are dealt out as they are, without a hash table before the shuffle
    summed = counted.repartition("phrase").groupBy("phrase").agg(*_summed())
    return stored(summed.where(F.col("a") >= least), f"frequent-{length}")


def _frequent_words(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The relation of frequent words, each such word with its language and count, and the languages' sizes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, languages = _Tally(), Counter()
        for found in _word_occurrences(batches):
            yield from (_with_nulls(rows, _COUNTS) for rows in tally.add(found))
            languages.update(found.by_language())
        yield from (_with_nulls(rows, _COUNTS) for rows in tally.rows())
        yield _with_nulls(pa.record_batch({"lang": pa.array(languages.keys(), pa.string()), "a": pa.array([n * MARKS for n in languages.values()], pa.int64())}), _COUNTS)

    counted = docs.mapInArrow(count, "phrase bigint, lang string, a bigint").repartition("phrase", "lang").groupBy("phrase", "lang").agg(*_summed())
    counted = stored(counted.where(F.col("phrase").isNull() | (F.col("a") >= least)), "frequent-1")
    sizes = counted.where("phrase is null").select("lang", F.col("a").alias("n"))
    counts = counted.where("phrase is not null").select("phrase", "a", "mark")
    known = docs.sparkSession.sparkContext.broadcast(frequent_filter(counts))
    described_here = docs.sparkSession.sparkContext.broadcast(_described_filter(counts))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for found in _word_occurrences(batches):
            at = np.flatnonzero(known.value.passes(found.phrases))
            kept = Occurrences(found.places[at], found.phrases[at], found.marks[at])
            yield _with_nulls(_relation_rows(kept), _WORD_ROWS)
            at = at[described_here.value.passes(marked(kept.phrases, kept.marks))]
            yield _with_nulls(found.described(at[seen.first(found.phrases[at])]), _WORD_ROWS)

    rows = stored(docs.mapInArrow(keep, f"{RELATION}, phrase bigint, lang string, word string"), "occurrences-1")
    named = rows.where("phrase is not null").groupBy("phrase").agg(F.first("lang").alias("lang"), F.first("word").alias("text"))
    described = named.join(counts.drop("mark"), "phrase").withColumns({"last": F.col("text"), "starts": F.array("a"), "ends": F.array("a")})
    return rows.where("steps is not null").select("steps", "phrases"), stored(described, "phrases-1"), sizes


def _longer_phrases(relation: DataFrame, shorter: DataFrame, least: int, length: int) -> tuple[DataFrame, DataFrame]:
    """The relation of frequent phrases one word longer than those of ``relation``, and their descriptions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for found in _read_relation(batches):
            yield from tally.add(_joined(found))
        yield from tally.rows()

    counts = _frequent(relation.mapInArrow(count, "phrase bigint, a bigint"), least, length)
    known = relation.sparkSession.sparkContext.broadcast(frequent_filter(counts))
    described_here = relation.sparkSession.sparkContext.broadcast(_described_filter(counts))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = _Seen()
        for found in _read_relation(batches):
            longer = _joined(found)
            kept = longer.where(known.value.passes(longer.phrases))
            yield _with_nulls(_relation_rows(kept), _PHRASE_ROWS)
            new = kept.where(described_here.value.passes(marked(kept.phrases, kept.marks)))
            new = new.where(seen.first(new.phrases))
            yield _with_nulls(pa.record_batch({"phrase": new.phrases, "head": new.heads, "tail": new.tails}), _PHRASE_ROWS)

    rows = stored(relation.mapInArrow(keep, f"{RELATION}, phrase bigint, head bigint, tail bigint"), f"occurrences-{length}")
    parts = rows.where("phrase is not null").groupBy("phrase").agg(F.first("head").alias("head"), F.first("tail").alias("tail"))
    heads = shorter.select(F.col("phrase").alias("head"), "lang", F.col("text").alias("head_text"), F.col("starts").alias("head_starts"))
    tails = shorter.select(F.col("phrase").alias("tail"), "last", F.col("ends").alias("tail_ends"))
    described = parts.join(counts, "phrase").join(heads, "head").join(tails, "tail")
    columns = {
        "text": F.concat_ws(" ", "head_text", "last"),
        "starts": F.concat("head_starts", F.array("a")),
        "ends": F.concat("tail_ends", F.array("a")),
    }
    described = described.withColumns(columns).select("phrase", "lang", "text", "a", "last", "starts", "ends", "head", "tail")
    return rows.where("steps is not null").select("steps", "phrases"), stored(described, f"phrases-{length}")


def _weakest_cut(length: int) -> Column:
    """The cut with the lowest score, the earliest of equal ones, as (score, cut, l, r)."""
    cuts = []
    for k in range(1, length):
        first, rest = F.element_at("starts", k), F.element_at("ends", length - k)
        score = F.expr(f"cast(a as decimal(19, 0)) * 2000000 div (cast(starts[{k - 1}] as decimal(19, 0)) + ends[{length - k - 1}])")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), first.alias("l"), rest.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, kept: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``kept`` strongest phrases of 2 to ``longest`` words in each language of ``docs``.

    ``docs`` has ``text`` and ``lang``.  Pieces end at ``. , ; : ! ?`` and line breaks, words at
    spaces and tabs; A to Z count as lower case.  A phrase needs ``least`` occurrences.  Its score is
    2,000,000 times its count over the summed counts of its two sides, at the weakest cut.  A phrase
    is left out when a longer one around it has ``covered_percent`` of its occurrences.

    Returns lang, rank, phrase, a (occurrences), l and r (those of the two sides), n (words of the
    language) and score.  Equal scores go by more occurrences, then by phrase.  Null texts count as
    empty, a null language as ``und``; repeated rows count each time; other columns don't matter.  An
    empty table gives no rows.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    relation, described, sizes = _frequent_words(docs, least)
    levels = []
    for length in range(2, longest + 1):
        relation, described = _longer_phrases(relation, described, least, length)
        levels.append(described)
    candidates = []
    for length, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), 2):
        level = level.withColumn("cut", _weakest_cut(length))
        if longer is not None:  # the most frequent phrase around another is one word longer
            around = longer.select(F.explode(F.array("head", "tail")).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("around"))
            covered = F.expr(f"cast(around as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {covered_percent}")
            level = level.join(around, "phrase", "left").where(~F.coalesce(covered, F.lit(False)))
        candidates.append(level.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    found = candidates[0]
    for more in candidates[1:]:
        found = found.union(more)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= kept)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= kept)
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

