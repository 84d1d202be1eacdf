"""Finding the licences that texts state.

An Aho-Corasick automaton looks for notice phrases and identifier tags in one
pass over the words of a text.  The expression after a tag ("MIT OR (GPL-2.0-only
WITH Classpath-exception-2.0)") is parsed with the shunting-yard method and
evaluated for the licences it names and for whether it leaves a permissive choice.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased.  A null or empty text has no words and no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.storage import documents

# The phrases whose places are reported, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that add labels.
NOTICE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
PERMISSIVE = re.compile(r"(mit|apache|0?bsd|isc|cc0|cc-by-\d|zlib|unlicense)", re.I)
# What a licence identifier may start with; other words after a tag name no licence.
IDENTIFIER = re.compile(
    PERMISSIVE.pattern + r"|(a?gpl|lgpl|mpl|epl|eupl|cddl|cpl|cc-by|artistic|bsl|ofl|odbl|openssl|osl|php|postgresql"
    r"|psf|python|ruby|ncsa|ms-pl|wtfpl|w3c|x11|licenseref|documentref)\b", re.I)

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_TO_WORDS = bytes.maketrans(_SEPARATORS + _UPPER, b" " * len(_SEPARATORS) + _LOWER)
_WORD = re.compile(rb"[^ ]+")
_AFTER_TAG = re.compile(rb"[ \t]*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"\s*([()]|[\w.+:-]+)")
_BINDING = {"or": 1, "and": 2, "with": 3}


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased, in UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class Terms(NamedTuple):
    licences: frozenset[str]
    permissive: bool


def evaluate_expression(expression: str) -> Terms | None:
    """The licences of an expression and whether it can be met permissively.

    "or" offers a choice, "and" binds to both sides, "with" adds an exception to
    the licence before it.  Text after a complete expression (the end of a
    comment, say) is ignored; None if there is no complete expression of known licences.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            choose = any if operator == "or" else all
            values.append(Terms(left.licences | right.licences,
                                choose((left.permissive, right.permissive))))

    operand_next, at = True, 0
    while match := _TOKEN.match(expression, at):
        token = match[1].lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token in _BINDING or waiting[-1:] != ["with"] and not IDENTIFIER.match(token):
                return None
            else:
                values.append(Terms(frozenset([token]), bool(PERMISSIVE.match(token))))
                operand_next = False
        elif token in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        else:
            break
        at = match.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **NOTICE_PHRASES, TAG_PHRASE: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _tagged_expressions(text: str, tags: list[int]) -> Iterator[str]:
    """What follows each tag on its line; *tags* are the places of their last words."""
    data = text.encode("utf-8", "surrogatepass")
    ends = [word.end() for word in _WORD.finditer(data.translate(_TO_WORDS))]
    for last_word, next_tag in zip(tags, [*tags[1:], -1]):
        if match := _AFTER_TAG.match(data, ends[last_word], ends[next_tag]):
            yield match[1].decode("utf-8", "surrogatepass")


class Scan(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float
    permissive: bool | None


def scan_text(text: str) -> Scan:
    words = words_of(text)
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, tags, base, found, choices, doubt = [], [], set(), set(), [], 1.0
    n_before = counted = 0  # words that end before the hit; counted on from the hit before
    for end, (phrase, label) in _automaton().iter(line):
        n_before, counted = n_before + line.count(" ", counted, end), end
        if phrase == TAG_PHRASE:
            tags.append(n_before - 1)
            continue
        if phrase in BASE_PHRASES:
            places.append(n_before - phrase.count(" ") - 1)
            base.add(label)
        if label not in found:
            found.add(label)
            doubt *= 0.2
            choices.append(bool(PERMISSIVE.match(label)))
    if tags:
        for expression in _tagged_expressions(text, tags):
            if terms := evaluate_expression(expression):
                found |= terms.licences
                doubt *= 0.05
                choices.append(terms.permissive)
    return Scan(len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(found)), 1 - doubt,
                all(choices) if choices else None)


def scan_licences(text: Column) -> Column:
    """Scan a text column for licences.

    Gives a struct: n_words; n_base, first_word and last_word (places of the base
    phrases: how many, and the word at which the first and last start); base_labels
    and labels (sorted, joined by commas); score (0 without any notice, nearer 1 the
    more and the clearer they are); permissive (null without a notice).
    """
    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, "
                  "labels string, score double, permissive boolean")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(map(scan_text, texts.fillna("")), columns=Scan._fields)
        return found.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return scan(text)


def document_licences(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the fields of scan_licences."""
    return docs.select("doc_id", scan_licences(docs["text"]).alias("scan")).select("doc_id", "scan.*")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    return document_licences(documents(spark, folder))
