"""License scan: fixed phrases, and notices written as templates that compile to token automata.

A template is wording with marked regions: ``[words]`` may be missing, ``{n}`` stands for up to n
words of any kind, such as a name or a year. Everything else is mandatory and must match word for
word; letter case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import bytewords
from riskframe.tables import read_table

#: Labels of phrases that count wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_BSD_START = ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
              "following conditions are met [1] redistributions of source code must retain the above copyright notice this list of "
              "conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice "
              "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
              "distribution ")
_BSD_ADVERTISING = ("[3] all advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement this product includes software developed by {20} ")
_BSD_NAMES = ("[3] [4] neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission ")
_BSD_END = ("this software is provided by {12} as is and any express or implied warranties including but not limited to the implied "
            "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for "
            "any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of "
            "substitute goods or services loss of use data or profits or business interruption however caused and on any theory of "
            "liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the "
            "use of this software even if advised of the possibility of such damage")

#: Notices by label. They are the usual wording of licenses and of the lines that refer to them.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license [version] 2.0"),
    ("gpl-2.0", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation [either] version 2"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation [either] version 3"),
    ("cc-by-4.0", "licensed under [a] [the] [creative commons] cc by 4.0"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [creative commons] cc by nc 4.0"),
    ("cc-by-sa-4.0", "licensed under [a] [the] [creative commons] cc by sa 4.0"),
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "copyright {12} permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
            "and to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright "
            "notice and this permission notice [including the next paragraph] shall be included in all copies or substantial portions "
            "of the software the software is provided as is without warranty of any kind express or implied including but not limited "
            "to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be "
            "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of "
            "or in connection with the software or the use or other dealings in the software"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
            "provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
            "and {12} disclaims all warranties with regard to this software including all implied warranties of merchantability and "
            "fitness in no event shall {12} be liable for any special direct indirect or consequential damages or any damages "
            "whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
            "action arising out of or in connection with the use or performance of this software"),
    ("bsd", _BSD_START + _BSD_END),
    ("bsd", _BSD_START + _BSD_NAMES + _BSD_END),
    ("bsd", _BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
)


class TokenAutomaton:
    """A nondeterministic automaton over word hashes; state 0 starts, the last one accepts."""

    def __init__(self, template: str):
        self.words: list[dict[int, int]] = [{}]
        self.any: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        opened = None
        for token in re.findall(r"\[|\]|\{\d+\}|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", template.lower()):
            at = len(self.words) - 1
            if token == "[":
                opened = at
            elif token == "]":
                self.skips[opened].append(at)
            elif token[0] == "{":
                first = at
                for _ in range(int(token[1:-1])):
                    last = len(self.any) - 1
                    self.any[last] = self._add()
                for s in range(first, len(self.words) - 1):
                    self.skips[s].append(len(self.words) - 1)
            else:
                self.last = bytewords.word_hash(token)  # templates end with a word of their own
                self.words[at][int(self.last)] = self._add()

        self.longest = len(self.words) - 1

    def _add(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = [s for s in self.skips[todo.pop()] if s not in states]
            states.update(new)
            todo += new
        return states

    def _step(self, states: set[int], word: int) -> set[int]:
        moved = {self.words[s].get(word) for s in states} | {self.any[s] for s in states}
        return self._closed(moved - {None})

    def openings(self) -> list[tuple[int, int | None]]:
        """The one or two words that any match begins with; None stands for any word."""
        out = []
        for s in self._closed({0}):
            for word, after in self.words[s].items():
                following = self._closed({after})
                known = [w for f in following for w in self.words[f]]
                out += [(word, None)] if any(self.any[f] for f in following) or not known else [(word, w) for w in known]
        return out

    def match(self, hashes: np.ndarray) -> int:
        """Number of words of the shortest match at the beginning of ``hashes``; 0 if there is none.

        Every word moves all states on, so no match is longer than the template, and no more words are read.
        """
        states = self._closed({0})
        for n, word in enumerate(hashes[:self.longest].tolist(), 1):
            states = self._step(states, word)
            if len(self.words) - 1 in states:
                return n
            if not states:
                break
        return 0


def _places(hashes: np.ndarray, doc: np.ndarray, phrase: Sequence[int | None]) -> np.ndarray:
    """Where the phrase's words stand in a row within a document; None fits any word."""
    n = len(hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    found = np.flatnonzero(hashes[:n] == np.uint64(phrase[0]))
    for k, word in enumerate(phrase[1:], 1):
        if word is not None:
            found = found[hashes[found + k] == np.uint64(word)]
    return found[doc[found] == doc[found + len(phrase) - 1]]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """License labels of every whole text, by phrases and by templates.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (the smallest and the largest of them, from 0; else null), ``base_labels`` and ``labels`` (sorted,
    comma-joined, empty if none) and ``score``, the share of words inside phrases or notices. Null and
    empty texts have no words and score 0.
    """
    def run(batches):
        fixed = [([int(bytewords.word_hash(w)) for w in p.split()], label) for p, label in phrases.items()]
        automata = [(TokenAutomaton(t), label) for label, t in templates]
        starts = [(a, label, a.openings()) for a, label in automata]
        for batch in bytewords.slices(batches):
            found = bytewords.words(batch.column("text"), bytewords.NOT_ALPHANUMERIC)
            n = np.diff(found.bounds)
            doc = np.repeat(np.arange(batch.num_rows), n)
            covered = np.zeros(len(doc) + 1, np.int64)
            base, own, places = [set() for _ in n], [set() for _ in n], [np.zeros(0, np.int64)]
            for phrase, label in fixed:
                at = _places(found.hashes, doc, phrase)
                places.append(at)
                np.add.at(covered, at, 1)
                np.add.at(covered, at + len(phrase), -1)
                for d in doc[at].tolist():
                    base[d].add(label)
            for automaton, label, openings in starts:
                ends = np.append(np.flatnonzero(found.hashes == automaton.last), 2 * len(doc) + automaton.longest)
                for opening in openings:
                    at = _places(found.hashes, doc, opening)
                    near = ends[np.searchsorted(ends, at, side="right")] - at < automaton.longest  # else no match can end
                    for at in at[near].tolist():
                        size = automaton.match(found.hashes[at:found.bounds[doc[at] + 1]])
                        if size:
                            own[doc[at]].add(label)
                            covered[at] += 1
                            covered[at + size] -= 1
            at = np.sort(np.concatenate(places))
            cuts = np.searchsorted(at, found.bounds)
            n_base = np.diff(cuts)
            none = n_base == 0
            edge = [np.where(none, 0, np.append(at, 0)[np.minimum(c, len(at))] - found.bounds[:-1]) for c in (cuts[:-1], cuts[1:] - 1)]
            inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
            share = (inside[found.bounds[1:]] - inside[found.bounds[:-1]]) / np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(n_base), pa.array(edge[0], mask=none), pa.array(edge[1], mask=none),
                 pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | o)) for b, o in zip(base, own)]),
                 pa.array(share)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
