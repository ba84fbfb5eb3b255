"""Licence notices in texts, found with a suffix automaton of the notices' words.

The automaton holds every run of words that occurs in any known notice. Reading a text word by word, it
tells at each word how long the run ending there is that some notice also has. Long runs that lie in the
same order in text and notice are chained, and the share of the notice that a chain covers is its score. Licences
have relatives with nearly the same words, so a chain must hold the words that tell its licence apart, and of
chains that overlap in the text only the one that covers most gives a label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.workers import blocks, text_bounds
from blotter.session import ship_package

SCANNED = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

# Phrases that name a licence by themselves, wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# What licences of the BSD family begin with.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)

# Whole texts of short licences, and the notices by which works name longer ones: the label, words that must stand there in one
# piece because they tell the licence from its relatives, and the text.
NOTICES = [
    ("mit", "the MIT License", "Released under the MIT License"),
    (
        "mit",
        "to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    (
        "mit",
        "to deal in the Software without restriction",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
        "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "isc",
        "for any purpose with or without fee is hereby granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("bsd", "use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "use in source and binary forms", _BSD_CONDITIONS),
    (
        "bsd",
        "may be used to endorse or promote products",
        _BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "apache-1.1",
        "developed by the Apache Software Foundation",
        _BSD_CONDITIONS + " The end-user documentation included with the redistribution, if any, must include the following acknowledgment: This product includes software developed by the Apache Software Foundation",
    ),
    ("apache-1.1", "Version 1.1", "Licensed under the Apache License, Version 1.1"),
    ("apache-1.1", "Apache Software License, Version 1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("apache-2", "Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("cc-by", "CC BY 4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "CC BY-ND", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc", "CC BY-NC", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-sa", "CC BY-NC-SA", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "CC BY-NC-ND", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Attribution-ShareAlike", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "Attribution-NoDerivatives", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "Attribution-NonCommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Attribution-NonCommercial", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "NonCommercial-ShareAlike", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "NonCommercial-NoDerivatives", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    ("gpl", "GNU General Public License", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "GNU Affero General Public License", "This work is licensed under the GNU Affero General Public License, version 3"),
    (
        "gpl",
        "GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    (
        "agpl",
        "GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    ("mpl-2", "Mozilla Public License", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# A run counts from this many words on; runs of one chain lie at most so many words apart; a chain names its licence from this share on.
SHORTEST_RUN, WIDEST_GAP, LEAST_SHARE = 3, 6, 0.6

# Small letters for capitals; blanks for everything up to "~" that is neither letter nor digit.
_FOLDED = bytes(b | 0x20 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def folded(text: str) -> list[str]:
    """The words of a notice, as they are found in texts."""
    return text.encode().translate(_FOLDED).decode().split()


class NoticeAutomaton:
    """Suffix automaton of several word sequences. State 0 is the empty run."""

    def __init__(self, notices: list[tuple[str, str, str]], phrases: dict[str, str]):
        self.notices = [(label, folded(text)) for label, _, text in notices]
        # Where the words that tell it apart begin and end in each notice.
        self.telling = []
        for (_, words), (_, telling, _) in zip(self.notices, notices):
            own = folded(telling)
            at = next(i for i in range(len(words)) if words[i : i + len(own)] == own)
            self.telling.append((at, at + len(own) - 1))
        self.phrases = [(label, text.split()) for text, label in phrases.items()]
        sequences = [words for _, words in self.notices + self.phrases]
        self.codes = {w.encode(): i for i, w in enumerate(dict.fromkeys(w for s in sequences for w in s), 1)}
        self.follows = np.zeros((len(self.codes) + 1,) * 2, bool)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set] = defaultdict(set)
        for k, words in enumerate(sequences):
            last, before = 0, 0
            for i, word in enumerate(words):
                code = self.codes[word.encode()]
                self.follows[before, code] = before > 0
                last, before = self._extend(last, code), code
                ends[last].add((k, i))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            ends[self.link[state]] |= ends[state]
        known = len(self.notices)
        # Where each run occurs in the notices, and which phrases each run can end with.
        self.places: list[dict[int, list[int]]] = [{} for _ in self.next]
        for state, own in enumerate(self.places):
            for k, place in sorted(x for x in ends[state] if x[0] < known):
                own.setdefault(k, []).append(place)
        self.closes: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for label, words in self.phrases:
            whole = 0
            for word in words:
                whole = self.next[whole][self.codes[word.encode()]]
            for state in range(1, len(self.next)):
                above = state
                while above > 0 and above != whole:
                    above = self.link[above]
                if above == whole:
                    self.closes[state].append((label, len(words)))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _divide(self, state: int, code: int) -> int:
        """The state for the runs that end in ``state`` and go on with ``code``, and no longer ones."""
        target = self.next[state][code]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:  # an earlier sequence has this run
            return self._divide(last, code)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._divide(last, code)
        return new

    def runs(self, codes: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word, its place and the state and length of the longest known run that ends there."""
        state = length = 0
        for i, code in enumerate(codes):
            while state and code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.next[state]:
                state, length = self.next[state][code], length + 1
            yield i, state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """Start and label of every phrase, and the best share of a notice covered for each label that no better one overlaps."""
        codes = np.fromiter(map(self.codes.get, words, _ZEROS), np.int32, len(words))
        pairs = np.flatnonzero(self.follows[codes[:-1], codes[1:]])
        phrases, matches = [], []
        if len(pairs):
            for part in np.split(pairs, np.flatnonzero(np.diff(pairs) > 1) + 1):
                if len(part) < SHORTEST_RUN - 1:
                    continue
                first, run = int(part[0]), codes[part[0] : part[-1] + 2].tolist()
                before = (0, 0, 0)
                for i, state, length in [*self.runs(run), (len(run), 0, 0)]:
                    # The longest that this run gets in one of its notices at least.
                    if before[2] >= SHORTEST_RUN and (length <= before[2] or len(self.places[state]) < len(self.places[before[1]])):
                        matches.append((first + before[0], *before[1:]))
                    phrases += [(first + i + 1 - n, label) for label, n in self.closes[state] if n <= length]
                    before = i, state, length
        return phrases, self._labels(self._chains(matches))

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, float, int, int, str]]:
        """Chains of matches, each with the words it covers, their share of the notice, its start and end in the text, and the label."""
        done, chains = [], {}

        def close(k: int) -> None:
            start, end, _, covered, told = chains[k]
            label, notice = self.notices[k]
            if told:
                done.append((covered, covered / len(notice), start, end, label))

        for end, state, length in matches:
            for k, places in self.places[state].items():
                first, last = self.telling[k]
                start, text_end, notice_end, covered, told = chains.get(k, (0, -1, -1, 0, False))
                place = next((p for p in places if p > notice_end), None)
                if covered and place is not None and end - length - text_end <= WIDEST_GAP:
                    covered += min(length, place - notice_end, end - text_end)
                else:
                    if covered:
                        close(k)
                    place, start, covered, told = places[0], end - length + 1, length, False
                chains[k] = start, end, place, covered, told or place - length < first and last <= place
        for k in chains:
            close(k)
        return done

    @staticmethod
    def _labels(chains: list[tuple[int, float, int, int, str]]) -> dict[str, float]:
        """The largest share for each label, from chains that overlap none that covers more; of equals, the first notice counts."""
        best: dict[str, float] = {}
        taken = np.zeros(max((c[3] for c in chains), default=-1) + 1, bool)
        for _, share, start, end, label in sorted(chains, key=lambda c: (-c[0], -c[1])):
            if not taken[start : end + 1].any():
                taken[start : end + 1] = True
                best[label] = max(best.get(label, 0.0), share)
        return best


class _Zeros:
    """Endless zeros, as the second argument of ``dict.get`` under ``map``."""

    def __iter__(self):
        return self

    def __next__(self) -> int:
        return 0


_ZEROS = _Zeros()


@lru_cache(maxsize=1)
def known_notices() -> NoticeAutomaton:
    return NoticeAutomaton(NOTICES, PHRASES)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in each text: where phrases stand, which licences are named and how surely.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; capitals A to Z count as small.
    ``score`` is 1 if a phrase stands in the text, else the largest share that it has of a notice, with the words that tell it apart. One row per row
    of ``docs``; a null text counts as empty. Other columns are not looked at.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = known_notices()
        names = [x.split()[0] for x in SCANNED.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        for part in blocks(batches):
            data, bounds = text_bounds(part.column("text"))
            data, rows = data.tobytes().translate(_FOLDED), []
            for doc_id, start, end in zip(part.column("doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                words = data[start:end].split()
                phrases, shares = automaton.scan(words)
                base = {label for _, label in phrases}
                labels = base | {label for label, share in shares.items() if share >= LEAST_SHARE}
                starts = [at for at, _ in phrases]
                score = 1.0 if base else max(shares.values(), default=0.0)
                rows.append((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(scan, SCANNED)
