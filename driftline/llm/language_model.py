"""A bigram language model by deleted interpolation, counted and applied over all texts.

Maximum-likelihood estimates of order 0 to 2 are mixed with weights that depend on how often the
context was seen.  The weights are learned by expectation-maximisation: counts of one part of the
training texts predict the counts of a part held out from them.  The final counts cover both.

Every word has bigrams of its own.  Words at or above a fixed share of all tokens, and their frequent
bigrams, are broadcast, which the share bounds at ``1 / LEAST_SHARE`` entries each; their other bigrams
are counted and looked up in hash shards.  A place where either word is rarer becomes a row, and
windows over such rows count the rare word and the pair.  No rare word fills more than a small share
of a task, and the least share affects speed only, never a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.storage import stored
from driftline.llm.tokens import SLICE_BYTES, groups, mix, slices, words

#: Least share of all tokens at which a word or bigram is broadcast.
LEAST_SHARE = 2.0**-20
#: Bytes of text for each shard of the count tables, and the least number of shards.
SHARD_BYTES, LEAST_SHARDS = 16 << 20, 12
#: Parts in which each shard's counts are summed, so that a task holds one part at a time.
SHARD_PARTS = 8
#: Keys that a task gathers before it sends its counts on.
HELD_KEYS = 1 << 19
#: The token that closes each text; it is also the context of a text's first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Share of the training texts held out to learn the weights, as one part in so many.
HELD_OUT_PARTS = 5


@dataclass(frozen=True)
class Frequent:
    """Words above the least share, by ascending hash; class 0 stands for all other words."""

    hashes: np.ndarray
    totals: np.ndarray  # by class
    fitted: np.ndarray  # by class, without the held-out part
    tokens: int
    fitted_tokens: int
    types: int

    def classes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed unigram probability."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


@dataclass(frozen=True)
class Mixture:
    """Frequent words with mixture weights by context bucket, and the frequent bigrams."""

    words: Frequent
    weights: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray

    def log10(self, context: np.ndarray, own: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """log10 P(word | word before it), from how often the word before, the word and the pair were seen."""
        weight = self.weights[bucket(context)]
        return np.log10(weight[:, 0] / (self.words.types + 1) + weight[:, 1] * own / max(self.words.tokens, 1) + weight[:, 2] * pair / np.maximum(context, 1))

    def log10_of(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The same for pairs of classes seen ``counts`` times."""
        return self.log10(self.words.totals[pairs >> 32], self.words.totals[pairs & 0xFFFFFFFF], counts)


def bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts share weights with those seen about as often: one bucket for each power of two."""
    return np.frexp(counts.astype(np.float64))[1]


def closed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of texts with their end tokens, each token's text, and whether it is a first one."""
    found = words(column)
    hashes = np.insert(found.hashes, found.bounds[1:], END)
    sizes = found.counts + 1
    first = np.zeros(len(hashes), bool)
    first[np.cumsum(sizes) - sizes] = True
    return hashes, np.repeat(np.arange(len(sizes)), sizes), first


def class_pairs(known: Frequent, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each token the class before it in the high half and its own class in the low half."""
    own = known.classes(hashes)
    before = np.empty_like(own)
    before[1:] = own[:-1]
    before[first] = known.classes(np.array([END]))[0]
    return before << 32 | own


def both_frequent(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> 32 > 0) & (pairs & 0xFFFFFFFF > 0)


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[starts], *(np.add.reduceat(c[order], starts) if len(starts) else c[:0] for c in counts)


def _packed(shards: int, keys: np.ndarray, *columns: np.ndarray, parts: int = 1) -> Iterator[list]:
    """Parallel arrays split by the shard of their key, as bytes; ``parts`` splits every shard further."""
    part = (mix(keys.view(np.uint64)) % np.uint64(shards * SHARD_PARTS)).astype(np.int64) * parts // SHARD_PARTS
    shards = shards * parts
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(shards + 1))
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield [i, *(c[order[a:b]].tobytes() for c in (keys, *columns))]


def _batch(rows: list[list], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


_COUNTS = "shard int, keys binary, fitted binary, held binary"
_COUNT_NAMES, _COUNT_KINDS = ["shard", "keys", "fitted", "held"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _column(table: pa.Table | pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(name).to_pylist() if x is not None), kind)


def count_table(training: DataFrame, shards: int, known: Frequent | None = None) -> DataFrame:
    """Counts of all tokens, or of pairs of frequent words if ``known`` is given, in ``SHARD_PARTS`` rows per shard."""
    shared = training.sparkSession.sparkContext.broadcast(known)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows, first = closed(part.column("text"))
                keys = hashes.view(np.int64) if shared.value is None else class_pairs(shared.value, hashes, first)
                held = part.column("held").to_numpy(zero_copy_only=False)[rows].astype(np.int64)
                if shared.value is not None:
                    keys, held = keys[both_frequent(keys)], held[both_frequent(keys)]
                parts.append(summed(keys, 1 - held, held))
                if sum(len(p[0]) for p in parts) > HELD_KEYS:
                    parts = [summed(*map(np.concatenate, zip(*parts)))]
                    if len(parts[0][0]) > HELD_KEYS // 2:
                        yield _batch(list(_packed(shards, *parts.pop(), parts=SHARD_PARTS)), _COUNT_NAMES, _COUNT_KINDS)
        if parts:
            yield _batch(list(_packed(shards, *summed(*map(np.concatenate, zip(*parts))), parts=SHARD_PARTS)), _COUNT_NAMES, _COUNT_KINDS)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["shard"]):
            columns = summed(*(_column(group, c, np.int64) for c in _COUNT_NAMES[1:]))
            yield _batch([[group.column("shard")[0].as_py(), *(c.tobytes() for c in columns)]], _COUNT_NAMES, _COUNT_KINDS)

    sent = training.select("text", "held").mapInArrow(gathered, _COUNTS)
    return stored(sent.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(merged, _COUNTS), "counts")


def _frequent(table: DataFrame, least: float) -> tuple[np.ndarray, ...]:
    """Keys with at least ``least`` occurrences, in order, with both counts."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fitted, held = (_column(batch, c, np.int64) for c in _COUNT_NAMES[1:])
            keep = (fitted + held >= least) | (keys.view(np.uint64) == END)
            yield _batch([[0, keys[keep].tobytes(), fitted[keep].tobytes(), held[keep].tobytes()]], _COUNT_NAMES, _COUNT_KINDS)

    rows = table.mapInArrow(chosen, _COUNTS).toArrow()
    return summed(*(_column(rows, c, np.int64) for c in _COUNT_NAMES[1:]))


def frequent_words(table: DataFrame) -> Frequent:
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fitted, held = (_column(batch, c, np.int64) for c in _COUNT_NAMES[1:])
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (len(keys), fitted.sum(), held.sum())], ["types", "fitted", "held"])

    types, fitted, held = (int(x or 0) for x in table.mapInArrow(sizes, "types long, fitted long, held long").agg(F.sum("types"), F.sum("fitted"), F.sum("held")).first())
    keys, own, rest = _frequent(table, (fitted + held) * LEAST_SHARE)
    if not len(keys):  # nothing to learn from: the end token alone is known
        keys, own, rest = np.array([END]).view(np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    order = np.argsort(keys.view(np.uint64))
    keys, own, rest = keys[order], own[order], rest[order]
    return Frequent(keys.view(np.uint64), np.concatenate([[0], own + rest]), np.concatenate([[0], own]), fitted + held, fitted, types)


def rare_places(source: DataFrame, known: Frequent, shards: int) -> DataFrame:
    """A row for every place in ``source`` where the word or the one before it is rare.

    Columns: ``id``, ``part`` (0: not learned from, 1: fitted, 2: held out), ``before`` and ``own`` (class
    of a frequent word, or a negative hash), and how often the rare words and the pair occur in the
    training texts (``own_n``, ``before_n``, ``pair_n``) and in their fitted part (``own_f``, ...).
    """
    shared = source.sparkSession.sparkContext.broadcast(known)
    names = ["id", "part", "before", "own"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows, first = closed(part.column("text"))
                pairs = class_pairs(shared.value, hashes, first)
                marked = (hashes | np.uint64(1 << 63)).view(np.int64)
                before = np.where(pairs >> 32 > 0, pairs >> 32, np.concatenate([marked[:1], marked[:-1]]))
                own = np.where(pairs & 0xFFFFFFFF > 0, pairs & 0xFFFFFFFF, marked)
                at = np.flatnonzero(~both_frequent(pairs))
                row = pa.array(rows[at])
                yield pa.RecordBatch.from_arrays([part.column("id").take(row), part.column("part").take(row), pa.array(before[at]), pa.array(own[at])], names)

    found = source.select("id", "part", "text").mapInArrow(places, "id long, part int, before long, own long")
    # All places of a rare word meet in one task: those where it stands and those before a frequent word.
    found = found.withColumn("word", F.when(F.col("own") < 0, F.col("own")).otherwise(F.col("before"))).repartition(shards, "word")
    by_word, by_pair = Window.partitionBy("word"), Window.partitionBy("word", "before", "own")
    learned, fitted, stands = F.col("part") > 0, F.col("part") == 1, F.col("own") == F.col("word")
    counted = found.withColumns({"pair_n": F.count_if(learned).over(by_pair), "pair_f": F.count_if(fitted).over(by_pair)})
    counted = counted.withColumns({"word_n": F.count_if(learned & stands).over(by_word), "word_f": F.count_if(fitted & stands).over(by_word)})
    counted = stored(counted, "places")

    own = F.col("own") < 0
    single = counted.where("own >= 0 or before >= 0").select(
        *names, *[F.when(own, F.col(f"word_{c}")).alias(f"own_{c}") for c in "nf"], *[F.when(~own, F.col(f"word_{c}")).alias(f"before_{c}") for c in "nf"], "pair_n", "pair_f"
    )
    words_ = counted.where(own).groupBy(F.col("own").alias("before")).agg(F.first("word_n").alias("before_n"), F.first("word_f").alias("before_f"))
    double = counted.where("own < 0 and before < 0").withColumnsRenamed({"word_n": "own_n", "word_f": "own_f"}).join(words_, "before")
    return single.unionByName(double.select(single.columns))


def _seen(batch: pa.RecordBatch, totals: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the word before, the word and the pair at every place; ``totals`` has those of frequent words."""
    counts = []
    for word in ("before", "own"):
        code, rare = batch.column(word).to_numpy(), batch.column(f"{word}_{kind}").fill_null(0).to_numpy()
        counts.append(np.where(code < 0, rare, totals[np.maximum(code, 0)]))
    return *counts, batch.column(f"pair_{kind}").to_numpy()


def learn_weights(pairs: DataFrame, places: DataFrame, known: Frequent, rounds: int = 60) -> np.ndarray:
    """Mixture weights by context bucket: expectation-maximisation on the held-out counts.

    Held-out pairs with alike probabilities (to an eighth of a power of two) are summed first, so
    what reaches the driver is bounded whatever the size of the count table.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(known)
    names = ["bucket", "second", "first", "held"]

    def level(context: np.ndarray, own: np.ndarray, pair: np.ndarray, held: np.ndarray) -> pa.RecordBatch:
        with np.errstate(divide="ignore", invalid="ignore"):
            second = np.where(pair > 0, np.rint(8 * np.log2(pair / context)), -999).astype(np.int64)
            first = np.where(own > 0, np.rint(8 * np.log2(own / shared.value.fitted_tokens)), -999).astype(np.int64)
        code, total = summed((bucket(context).astype(np.int64) * 2048 - second) * 2048 - first, held)
        columns = [code // 2048 // 2048, -(code // 2048 % 2048), -(code % 2048), total]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted_words = shared.value.fitted
        for batch in batches:
            keys, fitted, held = (_column(batch, c, np.int64) for c in _COUNT_NAMES[1:])
            keys, fitted, held = keys[held > 0], fitted[held > 0], held[held > 0]
            yield level(fitted_words[keys >> 32], fitted_words[keys & 0xFFFFFFFF], fitted, held)

    def of_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield level(*_seen(batch, shared.value.fitted, "f"), np.ones(len(batch), np.int64))

    schema = "bucket long, second long, first long, held long"
    levels = pairs.mapInArrow(of_pairs, schema).union(places.where("part = 2").mapInArrow(of_places, schema))
    found = levels.groupBy(names[:3]).agg(F.sum("held").alias("held")).toArrow().sort_by([(n, "ascending") for n in names[:3]])
    at, second, first, held = (found.column(n).to_numpy() for n in names)
    chance = np.stack([np.full(len(at), 1 / (known.types + 1)), np.where(first > -999, 2.0 ** (first / 8), 0), np.where(second > -999, 2.0 ** (second / 8), 0)], axis=1)
    weights = np.full((65, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[at] * chance
        share *= (held / share.sum(axis=1))[:, None]
        gained = np.stack([np.bincount(at, share[:, i], 65) for i in range(3)], axis=1) + 1e-3 * np.array([1, 1, 1])
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probability of every text: ``id_column, n_tokens, n_known, train_tokens, base_score, score``.

    ``training`` is a condition that selects the rows to learn from.  ``base_score`` is that of the
    smoothed unigram model, ``score`` that of the mixture.  ``n_tokens`` counts the end token too, so
    a null or empty text has one.  Rows that repeat an id are scored together as one text each and
    summed; so are rows without an id.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-size // SHARD_BYTES))
    held = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT_PARTS)) == 0
    source = source.withColumn("part", F.when(~F.col("training"), 0).when(held, 2).otherwise(1))
    learned = source.where("training").withColumn("held", F.col("part") == 2)
    unigrams = count_table(learned, shards)
    known = frequent_words(unigrams)
    bigrams = count_table(learned, shards, known)
    pairs, fitted, held = _frequent(bigrams, known.tokens * LEAST_SHARE)
    places = rare_places(source, known, shards)
    model = docs.sparkSession.sparkContext.broadcast(Mixture(known, learn_weights(bigrams, places, known), pairs, fitted + held))

    names = ["shard", "slice", "keys", "counts", "rows", "ids"]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    schema = "shard int, slice long, keys binary, counts binary, rows binary, ids binary"
    sums = ["id", "n_tokens", "n_known", "base_score", "score"]

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What broadcast counts decide is summed here; rarer pairs of frequent words go to their shards."""
        m = model.value
        for batch in batches:
            for part in slices(batch, "text", 2 * SLICE_BYTES):
                hashes, rows, first = closed(part.column("text"))
                pair, n = class_pairs(m.words, hashes, first), len(part)
                counts, common = m.words.totals[pair & 0xFFFFFFFF], pair & 0xFFFFFFFF > 0
                at = np.minimum(np.searchsorted(m.pairs, pair), max(len(m.pairs) - 1, 0))
                sure = m.pairs[at] == pair if len(m.pairs) else np.zeros(len(pair), bool)
                known_ = np.bincount(rows[common], counts[common] > 0, n)
                base = np.bincount(rows[common], m.words.base(counts[common]), n)
                score = np.bincount(rows[sure], m.log10_of(pair[sure], m.counts[at[sure]]), n)
                decided = _sums(part.column("id"), np.bincount(rows, minlength=n), known_, base, score)
                home = part.column("id")[0].as_py() or 0  # brings the answers for one slice of text together
                out = [[int(hashes[0] % np.uint64(shards)), home, None, None, None, _bytes(decided)]]
                open_ = both_frequent(pair) & ~sure
                for shard, key, row in _packed(shards, pair[open_], rows[open_].astype(np.int32)):
                    here, row = np.unique(np.frombuffer(row, np.int32), return_inverse=True)
                    ids = pa.RecordBatch.from_arrays([part.column("id").take(pa.array(here))], ["id"])
                    out.append([shard, home, key, None, row.astype(np.int32).tobytes(), _bytes(ids)])
                yield _batch(out, names, kinds)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's counts come first, then what was asked of it.  All answers to a request form one row."""
        m, at_hand, held, keys, counts = model.value, None, [], None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                if row["keys"] is None:
                    yield _batch([[row["slice"], row["ids"]]], ["slice", "sums"], [pa.int64(), pa.binary()])
                    continue
                if row["shard"] != at_hand:
                    at_hand, held, keys, counts = row["shard"], [], np.zeros(1, np.int64), np.zeros(1, np.int64)
                if row["rows"] is None:
                    held.append((np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int64)))
                    continue
                if held:
                    keys, counts = summed(*map(np.concatenate, zip(*held)))
                    held = []
                wanted, of = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["rows"], np.int32)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                seen = np.where(keys[at] == wanted, counts[at], 0)
                ids = pa.ipc.open_stream(row["ids"]).read_next_batch().column(0)
                score = pa.array(np.bincount(of, m.log10_of(wanted, seen), len(ids)))
                answer = pa.RecordBatch.from_arrays([ids, score], ["id", "score"])
                yield _batch([[row["slice"], _bytes(answer)]], ["slice", "sums"], [pa.int64(), pa.binary()])

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers added up by text, a slice at a time."""
        held, size, at_hand = [], 0, None
        for batch in batches:
            for home, packed in zip(batch.column("slice").to_pylist(), batch.column("sums")):
                if held and (home != at_hand or size > HELD_KEYS):
                    yield _added_up(held, sums)
                    held, size = [], 0
                at_hand = home
                held.append(pa.ipc.open_stream(packed.as_buffer()).read_all())
                size += len(held[-1])
        if held:
            yield _added_up(held, sums)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in (b for b in batches if len(b)):
            context, own, pair = _seen(batch, m.words.totals, "n")
            new = batch.column("own").to_numpy() < 0  # frequent words have been added up already
            yield _sums(batch.column("id"), np.zeros(len(batch)), new & (own > 0), np.where(new, m.words.base(own), 0), m.log10(context, own, pair))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [(_column(batch.slice(i, 1), "fitted", np.int64) + _column(batch.slice(i, 1), "held", np.int64)).tobytes() for i in range(len(batch))]
            none = pa.nulls(len(batch), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.nulls(len(batch), pa.int64()), batch.column("keys"), pa.array(totals, pa.binary()), none, none], names)

    whole = F.floor(F.col("shard") / SHARD_PARTS).cast("int")
    requests = source.select("id", "text").mapInArrow(asked, schema).union(bigrams.withColumn("shard", whole).mapInArrow(added, schema))
    ordered = requests.repartition(2 * shards, "shard").sortWithinPartitions("shard", F.col("rows").isNotNull())
    summed_ = "id long, n_tokens long, n_known long, base_score double, score double"
    answers = ordered.mapInArrow(answered, "slice long, sums binary").repartition(shards, "slice").sortWithinPartitions("slice")
    parts = answers.mapInArrow(collected, summed_).union(places.mapInArrow(rare, summed_))
    total = parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in sums[1:]))
    return total.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _sums(ids: pa.Array, tokens: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [ids, *(pa.array(c.astype(np.int64)) for c in (tokens, known)), *(pa.array(c.astype(float)) for c in (base, score))]
    return pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "base_score", "score"])


def _added_up(parts: list[pa.Table], names: list[str]) -> pa.RecordBatch:
    """Sums by the first of ``names``; a part may lack some of the other columns."""
    total = pa.concat_tables(parts, promote_options="default").group_by(names[0], use_threads=False).aggregate([(c, "sum") for c in names[1:]])
    columns = [total.column(names[0]), *(total.column(f"{c}_sum").fill_null(0) for c in names[1:])]
    return pa.RecordBatch.from_arrays([c.combine_chunks() for c in columns], names)


def _bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()
