"""Splitting texts for byte-pair tokenizers, with results kept per word.

Byte-pair merges never cross a match ("word") of the split pattern.  A space
between two non-space characters always starts a word, so the stretch from one
such space to the next gives the same tokens wherever it stands.  Results are
therefore worked out once for each distinct word and looked up for each stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import regex

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
split_words = regex.compile(SPLIT_PATTERN).findall


class StretchCache:
    """Looks up the result of every stretch of a text.

    *solve* maps a list of distinct words to their results, *join* combines the
    results of a stretch's words, and *split* cuts a stretch into words.  Beyond
    *limit* results only those of the latest texts are kept, which bounds memory and
    changes no result.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable], join: Callable[[Iterable], object],
                 split: Callable[[str], list[str]] = split_words, limit: int = 800_000):
        self._solve, self._join, self._split, self._limit = solve, join, split, limit
        self._known: dict[str, object] = {}

    def results(self, texts: Iterable[str], group_chars: int = 2_000_000) -> Iterator[list]:
        """For each text, the results of its stretches, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= group_chars:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[list]:
        split = [_at_spaces(text) for text in texts]
        seen = set().union(*split)
        if loose := set(filter(_touches_space, seen)):  # a run of white space was cut up
            split = [parts if loose.isdisjoint(parts) else _between_words(text)
                     for text, parts in zip(texts, split)]
            seen = set().union(*split)
        if len(self._known) > self._limit:  # common words are in every group of texts
            self._known = {s: self._known[s] for s in seen.intersection(self._known)}
        self._learn(seen.difference(self._known))
        for parts in split:
            yield list(map(self._known.__getitem__, parts))

    def _learn(self, stretches: set[str]) -> None:
        known, several = self._known, []
        words = set()
        for stretch in stretches:
            if stretch[1:].isalpha() and (stretch[0] == " " or stretch[0].isalpha()):
                words.add(stretch)
            else:
                several.append((stretch, parts := self._split(stretch)))
                words.update(parts)
        new = list(words.difference(known))
        known.update(zip(new, self._solve(new)))
        for stretch, parts in several:
            known[stretch] = self._join(map(known.__getitem__, parts))


def _at_spaces(text: str) -> list[str]:
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)] if first else _between_words(text)


def _touches_space(stretch: str) -> bool:
    return stretch[1:2].isspace() or stretch[-1].isspace()


def _between_words(text: str) -> list[str]:
    return _WORD_STARTS.split(text) if text else []


_WORD_STARTS = regex.compile(r"(?<=\S)(?= \S)")
