"""Cut texts at places that no tokenizer joins across.

A single space between two characters that are not white space always starts a new unit: no
word, number, symbol or white-space run of a byte-level split pattern reaches across it, no
special string holds a space, and what follows is split the same way whatever stands before.
Units can therefore be encoded apart, remembered and reused, and a text can be cut there into
bounded pieces without changing its ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

STABLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"[^\S \n]")


def split_units(text: str) -> list[str]:
    """The units of ``text``; every unit but the first lost the space that starts it."""
    parts = text.split(" ")
    if "" in parts or " \n" in text or "\n " in text or _OTHER_SPACE.search(text):
        return STABLE_SPACE.split(text)
    return parts


def bounded_pieces(text: str, size: int) -> Iterator[str]:
    """``text`` in pieces that start at unit starts, each ending at the first one after ``size``."""
    start = 0
    while len(text) - start > size:
        found = STABLE_SPACE.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


class UnitMemo:
    """Remembers what ``encode`` gives for each unit.

    ``encode`` takes many strings; ``join`` puts the results of two neighbouring strings together.
    A comma or full stop that ends a unit after a letter is split off by every tokenizer here, so
    ``word,`` is put together from ``word`` and ``,``. Up to twice ``size`` units are kept; those
    not seen for longest go first.
    """

    def __init__(self, encode: Callable[[list[str]], list[Any]], join: Callable[[Any, Any], Any], size: int = 500_000):
        self.encode, self.join, self.size = encode, join, size
        self.known: dict[str, Any] = {}
        self.older: dict[str, Any] = {}
        self.marks = dict(zip(",.", encode([",", "."])))

    def lookup(self, text: str) -> tuple[list[str], list[Any]]:
        """The units of ``text`` and the result of each."""
        units = split_units(text)
        if len(self.known) > self.size:
            self.older, self.known = self.known, {}
        known, rest = self.known, units[1:]
        found = list(map(known.get, rest))
        if None in found:
            missing = {unit for unit, result in zip(rest, found) if result is None}
            marked = {u for u in missing if u[-1:] in self.marks and _is_letter(u[-2:-1])}
            self._learn((missing - marked) | {u[:-1] for u in marked})
            known.update((u, self.join(known[u[:-1]], self.marks[u[-1]])) for u in marked)
            found = list(map(known.get, rest))
        return units, [*self.encode(units[:1]), *found]

    def _learn(self, units: set[str]) -> None:
        new = []
        for unit in units:
            if unit in self.older:
                self.known[unit] = self.older[unit]
            elif unit not in self.known:
                new.append(unit)
        self.known.update(zip(new, self.encode([f" {unit}" for unit in new])))


def _is_letter(char: str) -> bool:
    """True for Latin letters; others are left out, as Unicode versions disagree about some."""
    return char < "\u0250" and char.isalpha()
