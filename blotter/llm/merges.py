"""Byte-pair encoding without replaying the merges: longest matches, checked in pairs.

A sequence of tokens is what the merges make of a text exactly when each two neighbours are what the
merges make of those two alone. So the encoder goes from left to right, takes the longest token that an
Aho-Corasick automaton of the vocabulary finds at a place, and looks its pair with the token before up in
a table. If they don't stand together it takes the next shorter token, and if none is left it goes back one
token. A place that was given up is never tried again, which keeps the time linear in the text.
"""

from __future__ import annotations

import json

import ahocorasick

# The last character of a word is another symbol than the same character inside one, in vocabularies that mark ends.
_LAST = 0x10000


class Merges:
    """Encoder for one vocabulary in the file format of the tokenizers library, with tokens written in byte characters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.settings = json.load(f)
        model = self.settings["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids = {self._symbols(token): i for token, i in model["vocab"].items()}
        pairs = (x if isinstance(x, list) else x.split(" ") for x in model["merges"])
        self.ranks = {(self._symbols(a), self._symbols(b)): i for i, (a, b) in enumerate(pairs)}
        self.matches = ahocorasick.Automaton()
        for token in self.ids:
            self.matches.add_word(token, len(token))
        self.matches.make_automaton()
        self.together: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str] = {}

    def _symbols(self, token: str) -> str:
        if self.end and token.endswith(self.end):
            token = token.removesuffix(self.end)
            return token[:-1] + chr(_LAST + ord(token[-1]))
        return token

    def replay(self, text: str) -> list[str]:
        """The tokens of a short text, by carrying out its merges in order of rank."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: str, token: str) -> bool:
        """Whether the merges leave these two side by side; ``before`` is empty at the start of a text."""
        known = self.together.get((before, token))
        if known is None:
            known = self.replay(before + token) == ([before, token] if before else [token])
            self.together[before, token] = known
        return known

    def prefix(self, token: str) -> str:
        """The next shorter token that starts like this one; empty if there is none."""
        found = self.shorter.get(token)
        if found is None:
            found = token[:-1]
            while found and found not in self.ids:
                found = found[:-1]
            self.shorter[token] = found
        return found

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-token, given in byte characters."""
        if self.end:
            word = word[:-1] + chr(_LAST + ord(word[-1]))
        if word in self.ids and self.fits("", word):
            return [self.ids[word]]
        longest = [0] * len(word)
        for last, length in self.matches.iter(word):
            if length > longest[last - length + 1]:
                longest[last - length + 1] = length
        tokens, at, given_up = [""], 0, set()
        token = word[: longest[0]]
        while True:
            while token and (at + len(token) in given_up or not self.fits(tokens[-1], token)):
                token = self.prefix(token)
            if token:
                tokens.append(token)
                at += len(token)
                if at == len(word):
                    return [self.ids[t] for t in tokens[1:]]
                token = word[at : at + longest[at]]
            elif len(tokens) > 1:
                given_up.add(at)
                token = tokens.pop()
                at -= len(token)
            else:
                raise ValueError(f"no tokens spell {word!r}")
