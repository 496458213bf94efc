"""Licence notices found by templates with optional and replaceable regions.

A template is licence wording with SPDX-style markup.  It is compiled into an automaton over words
that accepts a passage only if all mandatory words stand there exactly and in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.llm.storage import widened
from driftline.llm.tokens import Words, hash_words, slices, words

#: Everything but ASCII letters, digits and bytes of non-ASCII characters separates words.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Phrases whose words must stand next to each other, and the labels they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence wording by label.  ``<<beginOptional>>...<<endOptional>>`` may be left out;
#: ``<<var;match=a|b c>>`` stands for one of the wordings given, ``<<var;words=0-20>>`` for so many words.
TEMPLATES = {
    "mit-notice": "<<var;match=released|licensed|distributed|available>> under the <<beginOptional>>terms of the<<endOptional>> MIT License",
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;match=this software|the software>> and associated documentation files (the "
        "<<var;words=1-2>>), to deal in the <<var;words=1-2>> without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the <<var;words=1-2>>, and to permit persons to whom the <<var;words=1-2>> is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial "
        "portions of the <<var;words=1-2>>. THE <<var;words=1-2>> IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES "
        "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<var;match=NONINFRINGEMENT|NON-INFRINGEMENT>>. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<var;words=1-2>> OR THE USE OR OTHER "
        "DEALINGS IN THE <<var;words=1-2>>"
    ),
    "apache-2.0": "licensed under the Apache License<<beginOptional>>,<<endOptional>> Version 2.0 <<beginOptional>>(the License)<<endOptional>>",
    "gpl-2.0": "<<var;match=licensed|released|distributed|redistribute it and or modify it>> under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 2",
    "gpl-3.0": "<<var;match=licensed|released|distributed|redistribute it and or modify it>> under <<beginOptional>>the terms of<<endOptional>> the GNU General Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3",
    "cc-by-nc-4.0": "licensed under <<beginOptional>>a<<endOptional>> <<var;match=CC BY-NC|Creative Commons Attribution-NonCommercial>> 4.0 <<beginOptional>>International License<<endOptional>>",
    "cc-by-4.0": "licensed under <<beginOptional>>a<<endOptional>> <<var;match=CC BY|Creative Commons Attribution>> 4.0 <<beginOptional>>International License<<endOptional>>",
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "<<beginOptional>><<var;match=1|a>><<endOptional>> Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. <<beginOptional>><<var;match=2|b>><<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. <<beginOptional>><<var;words=0-1>> <<var;match=Neither the name "
        "of|Neither the names of|The name of|The names of>> <<var;words=1-30>> may <<var;match=be used|not be used>> to endorse or promote products derived from this software "
        "without specific prior written permission.<<endOptional>> THIS SOFTWARE IS PROVIDED BY <<var;words=1-20>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY DIRECT, "
        "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
        "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
        "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
    ),
    "isc": (
        "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS AND <<var;words=1-20>> <<var;match=DISCLAIMS|DISCLAIM>> ALL "
        "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var;words=1-20>> BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
        "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"
    ),
    "mpl-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
}


@dataclass(frozen=True)
class Automaton:
    """``steps[state]`` leads from a word's hash to next states, ``any_word[state]`` from any word."""

    steps: list[dict[int, set[int]]]
    any_word: list[set[int]]
    free: list[set[int]]
    anchor: np.ndarray

    def reach(self, states: set[int]) -> set[int]:
        """States reached without reading a word."""
        found, open_ = set(states), list(states)
        while open_:
            for s in self.free[open_.pop()] - found:
                found.add(s)
                open_.append(s)
        return found


def plain_words(text: str) -> list[int]:
    return words(pa.array([text]), SEPARATORS).hashes.tolist()


def compile_template(template: str) -> Automaton:
    steps: list[dict[int, set[int]]] = [{}]
    any_word: list[set[int]] = [set()]
    free: list[set[int]] = [set()]

    def state() -> int:
        steps.append({}), any_word.append(set()), free.append(set())
        return len(steps) - 1

    def chain(at: int, hashes: list[int]) -> int:
        for h in hashes:
            following = state()
            steps[at].setdefault(h, set()).add(following)
            at = following
        return at

    at, opened, runs = 0, [], [[]]
    for part in re.split(r"(<<.*?>>)", template):
        if part == "<<beginOptional>>":
            opened.append(at)
            runs.append([])
        elif part == "<<endOptional>>":
            end = state()
            free[at].add(end), free[opened.pop()].add(end)
            at = end
            runs.append([])
        elif part.startswith("<<var;match="):
            end = state()
            for choice in part[12:-2].split("|"):
                free[chain(at, plain_words(choice))].add(end)
            at = end
            runs.append([])
        elif part.startswith("<<var;words="):
            least, most = map(int, part[12:-2].split("-"))
            end = state()
            for i in range(most + 1):
                if i >= least:
                    free[at].add(end)
                if i < most:
                    following = state()
                    any_word[at].add(following)
                    at = following
            at = end
            runs.append([])
        else:
            hashes = plain_words(part)
            at = chain(at, hashes)
            if not opened:
                runs[-1] += hashes
    free[at].add(state())
    return Automaton(steps, any_word, free, np.array(max(runs, key=len), np.uint64))


def matches(automaton: Automaton, hashes: list[int]) -> list[tuple[int, int]]:
    """Passages the automaton accepts, as first and last word; of those with one start the longest."""
    goal, found = len(automaton.steps) - 1, {}
    first = automaton.reach({0})
    live: list[tuple[int, set[int]]] = []
    for i, h in enumerate(hashes):
        live.append((i, first))
        after = []
        for start, states in live:
            following = set()
            for s in states:
                following |= automaton.steps[s].get(h, set()) | automaton.any_word[s]
            if following:
                following = automaton.reach(following)
                if goal in following:
                    found[start] = i
                after.append((start, following))
        live = after
    return list(found.items())


def phrase_starts(found: Words, phrase: np.ndarray) -> np.ndarray:
    """Places, over all texts, where the words of a phrase stand in a row within one text."""
    at = np.flatnonzero(found.hashes == phrase[0])
    row = np.searchsorted(found.bounds, at, "right") - 1
    at = at[at + len(phrase) <= found.bounds[row + 1]]
    for i, h in enumerate(phrase[1:], 1):
        at = at[found.hashes[at + i] == h]
    return at


def _scan(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    phrases = {label: hash_words(phrase.split()) for phrase, label in PHRASES.items()}
    automata = {label: compile_template(template) for label, template in TEMPLATES.items()}
    for batch in batches:
        for part in slices(batch, text):
            found = words(part.column(text), SEPARATORS)
            n = len(part)
            base: list[set[str]] = [set() for _ in range(n)]
            places: list[list[int]] = [[] for _ in range(n)]
            spans: list[list[dict]] = [[] for _ in range(n)]
            for label, phrase in phrases.items():
                for at in phrase_starts(found, phrase).tolist():
                    row = int(np.searchsorted(found.bounds, at, "right")) - 1
                    base[row].add(label)
                    places[row].append(at - int(found.bounds[row]))
            for label, automaton in automata.items():
                rows = np.searchsorted(found.bounds, phrase_starts(found, automaton.anchor), "right") - 1
                for row in np.unique(rows).tolist():  # only texts with the longest mandatory wording
                    own = found.hashes[found.bounds[row] : found.bounds[row + 1]].tolist()
                    spans[row] += [{"label": label, "first": a, "last": b} for a, b in matches(automaton, own)]
            columns = [
                pa.array(found.counts, pa.int64()),
                pa.array(places, pa.list_(pa.int64())),
                pa.array([sorted(x) for x in base], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]))),
            ]
            yield pa.RecordBatch.from_arrays([*part.drop_columns([text]).columns, *columns], [*part.drop_columns([text]).schema.names, "n_words", "places", "phrases", "notices"])


def scan_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Licence phrases and notices in whole texts.

    Replaces the text by ``n_words``, ``places`` (word positions where a phrase starts), ``phrases``
    (their labels) and ``notices`` (label, first and last word of each passage that a template
    accepts).  Case does not matter.  Null and empty texts have no words and empty lists.  All other
    columns pass through.
    """
    kept = docs.drop("n_words", "places", "phrases", "notices")
    schema = widened(kept.drop(text_column), n_words="long", places="array<long>", phrases="array<string>", notices="array<struct<label: string, first: long, last: long>>")
    return kept.mapInArrow(lambda b: _scan(b, text_column), schema)
