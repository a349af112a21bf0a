"""Licence notices in texts, found by matching template markup.

A template is the wording of a notice. ``[[...]]`` marks a part that may be missing,
``<<n>>`` stands for one to ``n`` words of any kind, such as a version or a holder's name.
Each template is compiled into an automaton over words, which accepts a stretch of text
only if all mandatory words follow each other exactly.

Words are runs of digits, ASCII letters in either case and characters beyond ASCII.
Null and empty texts have no words and no licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licences: a text that holds one mentions the licence.
NAMES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

_VERSION = "[[version]] [[v]] [[1]] [[2]] [[3]] [[4]] [[0]] [[5]]"
_BSD_CLAUSES = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the "
    "following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_NAMES = (
    "[[3]] neither the name of <<12>> nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by <<12>> as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<12>> be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
    "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
    "advised of the possibility of such damage"
)
_CC_VARIANTS = {
    "cc-by": ("", ""), "cc-by-sa": ("sa", "sharealike"), "cc-by-nd": ("nd", "noderivatives"), "cc-by-nc": ("nc", "noncommercial"),
    "cc-by-nc-sa": ("nc sa", "noncommercial sharealike"), "cc-by-nc-nd": ("nc nd", "noncommercial noderivatives"),
}

#: Notices: a text that holds one is released under the licence. Licences that are given in full
#: have all their wording here, so a text that adds or drops a condition is another licence.
NOTICES = (
    ("mit", "[[this <<2>> is]] [[released]] [[licensed]] under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
            "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
            "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
            "furnished to do so subject to the following conditions the above copyright notice and this permission notice [[including "
            "the next paragraph]] shall be included in all copies or substantial portions of the software the software is provided as "
            "is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness "
            "for a particular purpose and noninfringement in no event shall <<12>> be liable for any claim damages or other liability "
            "whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
            "other dealings in the software"),
    ("apache", "licensed under the apache license version <<2>>"),
    ("gpl", "licensed under the [[gnu]] [[lesser]] [[affero]] general public license [[as published by the free software foundation]] [[either]] version <<1>>"),
    ("gpl", "under the terms of the [[gnu]] general public license"),
    *((label, f"licensed under [[a]] [[the]] cc by {short} {_VERSION}") for label, (short, _) in _CC_VARIANTS.items()),
    *((label, f"licensed under [[a]] [[the]] creative commons attribution {name} {_VERSION} [[international]] [[unported]] [[public]] license")
      for label, (_, name) in _CC_VARIANTS.items()),
    ("bsd-2-clause", _BSD_CLAUSES + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CLAUSES + _BSD_NAMES + _BSD_DISCLAIMER),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
            "that the above copyright notice and this permission notice appear in all copies the software is provided as is and <<12>> "
            "disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no "
            "event shall <<12>> be liable for any special direct indirect or consequential damages or any damages whatsoever resulting "
            "from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in "
            "connection with the use or performance of this software"),
)

#: A notice after one of these words is denied; the words in ``BETWEEN`` may stand between them.
DENIALS = {b"not", b"never", b"no", b"cannot", b"t"}
BETWEEN = {b"released", b"licensed", b"distributed", b"available", b"provided", b"published", b"offered", b"is", b"are", b"be", b"been", b"longer", b"yet"}

SCAN_TYPE = "struct<n_words:bigint,names:array<struct<word:bigint,label:string>>,notices:array<string>>"

#: Bytes of UTF-8: letters in lower case, other ASCII signs as blanks.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class TokenAutomaton:
    """States are positions in the wording; ``None`` as a word stands for any word."""

    label: str
    steps: list[dict[bytes | None, int]] = field(default_factory=list)
    jumps: dict[int, list[int]] = field(default_factory=dict)
    #: The longest mandatory word; a text without it need not be read.
    key: bytes = b""

    @classmethod
    def compile(cls, label: str, template: str) -> TokenAutomaton:
        made, opened = cls(label), []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            if part == "[[":
                opened.append(len(made.steps))
            elif part == "]]":
                made.jumps.setdefault(opened.pop(), []).append(len(made.steps))
            elif part.startswith("<<"):
                first = len(made.steps)
                most = int(part[2:-2])
                made.steps += [{None: first + k + 1} for k in range(most)]
                for k in range(1, most):
                    made.jumps.setdefault(first + k, []).append(first + most)
            else:
                made.steps.append({(word := part.encode()): len(made.steps) + 1})
                if not opened:
                    made.key = max(made.key, word, key=len)
        return made

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.jumps.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """The end of the longest accepted stretch from ``start``; None if there is none."""
        states, at, end = self._reach({0}), start, None
        while states:
            if len(self.steps) in states:
                end = at
            if at == len(words):
                break
            word = words[at]
            open_steps = [self.steps[s] for s in states if s < len(self.steps)]
            states = self._reach({step[w] for step in open_steps for w in (word, None) if w in step})
            at += 1
        return end

    def stretches(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Start and end of the longest accepted stretch at every place that starts one."""
        first = {word for state in self._reach({0}) if state < len(self.steps) for word in self.steps[state]}
        starts = (at for at, word in enumerate(words) if word in first or None in first)
        return [(at, end) for at in starts if (end := self.match(words, at)) is not None]


@lru_cache(maxsize=1)
def _automata() -> tuple[list[TokenAutomaton], list[TokenAutomaton]]:
    return (
        [TokenAutomaton.compile(label, wording) for label, wording in NAMES.items()],
        [TokenAutomaton.compile(label, wording) for label, wording in NOTICES],
    )


def _is_denied(words: list[bytes], start: int) -> bool:
    while start and words[start - 1] in BETWEEN:
        start -= 1
    return start > 0 and words[start - 1] in DENIALS


def _granted(words: list[bytes], found: list[tuple[int, int, str]]) -> set[str]:
    """Labels of the notices that are not denied; of several at one place the longest counts."""
    longest: dict[int, int] = {}
    for start, end, _ in found:
        longest[start] = max(end, longest.get(start, 0))
    return {label for start, end, label in found if end == longest[start] and not _is_denied(words, start)}


def scan(text: str | None) -> dict:
    """Names found with their word positions, and the labels of notices found."""
    words = words_of(text)
    names, notices = _automata()
    present = set(words)
    named = [(place, a.label) for a in names if a.key in present for place, _ in a.stretches(words)]
    stated = sorted(_granted(words, [(*place, a.label) for a in notices if a.key in present for place in a.stretches(words)]))
    return {"n_words": len(words), "names": [{"word": w, "label": label} for w, label in sorted(named)], "notices": stated}


def _scan_texts(texts: pa.Array) -> pa.Array:
    name = pa.struct([("word", pa.int64()), ("label", pa.string())])
    found = pa.struct([("n_words", pa.int64()), ("names", pa.list_(name)), ("notices", pa.list_(pa.string()))])
    return pa.array((scan(text.as_py()) for text in texts), found)


def scan_text(text: Column) -> Column:
    """What ``scan`` finds in each text."""
    return F.arrow_udf(_scan_texts, SCAN_TYPE)(text)


def _labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: licences named and stated. ``score`` is how firmly the text is under a
    licence: 0 without any, 0.5 if one is only named, 1 if a notice grants it."""
    scanned = docs.select("doc_id", scan_text(F.col("text")).alias("found")).select("doc_id", "found.*")
    named = F.transform("names", lambda n: n["label"])
    places = F.transform("names", lambda n: n["word"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _labels(named).alias("base_labels"),
        _labels(F.concat(named, "notices")).alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def run_license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document."""
    return license_report(spark.read.parquet(f"{folder}/documents.parquet"))
