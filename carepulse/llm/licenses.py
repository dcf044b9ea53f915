"""License scan: phrases that name a license, and whole license wordings matched by templates.

A template is the wording of a license with markup: `[words]` may be left out and `{n}` stands for up to n words of
any kind, such as the name of the copyright holder. Each template becomes an automaton over words, which accepts a place
in a text only if all other words stand there exactly and in order. Case and punctuation do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from carepulse.llm.hashing import parts

# Phrases that name a license, with its label.
PHRASES: dict[str, str] = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_AS_IS = """express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for
a particular purpose are disclaimed. In no event shall {12} be liable for any direct, indirect, incidental, special,
exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of
use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract,
strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even
if advised of the possibility of such damage"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# Wordings of well-known licenses and of the notices that refer to them, by label.
TEMPLATES: dict[str, str] = {
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
        copies or substantial portions of the Software. The software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness for a particular
        purpose and noninfringement. In no event shall {12} be liable for any claim, damages or other liability, whether
        in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use
        or other dealings in the software""",
    "isc-text": """Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
        software is provided "as is" and {6} disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness""",
    "bsd-2-clause-text": f"{_BSD} This software is provided by {{12}} as is and any {_AS_IS}",
    "bsd-3-clause-text": f"""{_BSD} [3.] Neither the name of {{12}} nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission. This software
        is provided by {{12}} as is and any {_AS_IS}""",
    "apache-2.0-notice": """Licensed under the Apache License, Version 2.0 [(the "License"); you may not use this file
        except in compliance with the License]""",
    "gpl-notice": """licensed under the [terms of the] GNU [Lesser] [Affero] General Public License [as published by the
        Free Software Foundation] [, either] version {2}""",
    "gpl-program-notice": """is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "mit-notice": "under the [terms of the] MIT License",
    "cc-by-notice": "licensed under [a] [the] [Creative Commons] CC BY [NC] [SA] [ND] {2}",
}

# Digits and lower-case letters stay, capitals are lowered and other ASCII characters separate words.
_FOLD = bytes(i if chr(i).isalnum() or i > 127 else 32 for i in range(256)).lower()

_PLACE = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters outside ASCII, with A-Z lower-cased."""
    return text.translate(_FOLD).split()


class TokenAutomaton:
    """Accepts the places of a text where a template's mandatory words stand, in one step a word.

    State i means that the template was read up to its word number i. `_ways` lists the states that a state reaches
    without a word, past parts that may be left out; sets of states are numbered when a text first reaches them.
    """

    def __init__(self, template: str) -> None:
        self._expected: list[bytes | None] = []  # None takes any word
        skips: list[tuple[int, int]] = []
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\[\]{}]+", template):
            if part == "[":
                opened.append(len(self._expected))
            elif part == "]":
                skips.append((opened.pop(), len(self._expected)))
            elif part[0] == "{":
                first, size = len(self._expected), int(part[1:-1])
                skips += [(first + i, first + size) for i in range(size)]
                self._expected += [None] * size
            else:
                self._expected += words_of(part.encode())
        if opened or not self._expected or any(start == 0 for start, _ in skips):
            raise ValueError("a template needs closed brackets and a mandatory word first")
        self._ways: list[list[int]] = [[] for _ in range(len(self._expected) + 1)]
        for start, end in skips:
            self._ways[start].append(end)
        #: The mandatory words that every accepted place begins with.
        self.opening = b" ".join(self._expected[: min((start for start, _ in skips), default=None)])
        self._known = frozenset(self._expected)
        self._steps: dict[tuple[frozenset, bytes | None], frozenset] = {}

    def accepted(self, words: list[bytes], start: int) -> int:
        """Number of words of the longest accepted part of a text that begins at `start`; 0 if none does."""
        states, longest = frozenset([0]), 0
        for at in range(start, len(words)):
            word = words[at] if words[at] in self._known else None
            after = self._steps.get((states, word))
            if after is None:
                after = self._steps[states, word] = self._after(states, word)
            if not after:
                break
            if len(self._expected) in after:
                longest = at + 1 - start
            states = after
        return longest

    def _after(self, states: frozenset, word: bytes | None) -> frozenset:
        ahead = [state + 1 for state in states
                 if state < len(self._expected) and self._expected[state] in (None, word)]
        reached = set(ahead)
        while ahead:
            new = set(self._ways[ahead.pop()]) - reached
            reached |= new
            ahead += new
        return frozenset(reached)


def scan_licenses(text: Column, templates: Mapping[str, str] = TEMPLATES) -> Column:
    """Licenses in a text column, as a struct (n_words, mentions, notices, score).

    `mentions` are the places of the PHRASES and `notices` those where a template of `templates` matches whole, each as
    (label, start, words) with words counted from 0, by start. `score` is the share of the text's words that belong to
    either. A null text counts as empty: no words, no places and a score of 0.
    """
    templates = dict(templates)

    @arrow_udf("struct<n_words:bigint,mentions:array<struct<label:string,start:bigint,words:bigint>>,"
               "notices:array<struct<label:string,start:bigint,words:bigint>>,score:double>")
    def scanned(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = {label: TokenAutomaton(template) for label, template in templates.items()}
        for column in columns:
            rows = [_scan(words_of(text or b""), automata) for texts in parts(iter([column]), rows=50) for text in texts]
            sizes, mentions, notices, scores = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(mentions, _PLACE), pa.array(notices, _PLACE),
                 pa.array(scores, pa.float64())], ["n_words", "mentions", "notices", "score"])

    return scanned(text.cast("binary"))


def _scan(words: list[bytes], automata: dict[str, TokenAutomaton]) -> tuple[int, list[dict], list[dict], float]:
    line = b" %s " % b" ".join(words)
    mentions = [_place(label, start, phrase.count(" ") + 1)
                for phrase, label in PHRASES.items() for start in _starts(line, phrase.encode())]
    notices = []
    for label, automaton in automata.items():
        for start in _starts(line, automaton.opening):
            if size := automaton.accepted(words, start):
                notices.append(_place(label, start, size))
    covered = end = 0
    mentions.sort(key=_by_start)
    notices.sort(key=_by_start)
    for place in sorted(mentions + notices, key=_by_start):
        covered += max(0, place["start"] + place["words"] - max(end, place["start"]))
        end = max(end, place["start"] + place["words"])
    return len(words), mentions, notices, covered / max(len(words), 1)


def _place(label: str, start: int, words: int) -> dict:
    return {"label": label, "start": start, "words": words}


def _by_start(place: dict) -> tuple[int, int, str]:
    return place["start"], place["words"], place["label"]


def _starts(line: bytes, phrase: bytes) -> Iterator[int]:
    """Numbers of the words at which `phrase` begins in words joined, opened and closed by blanks."""
    wanted = b" %s " % phrase
    at, word, counted = line.find(wanted), 0, 0
    while at >= 0:
        word += line.count(b" ", counted, at)
        counted = at
        yield word
        at = line.find(wanted, at + 1)
