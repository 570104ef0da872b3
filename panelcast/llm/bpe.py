"""Splitting text into pieces that a byte-level BPE tokenizer treats independently.

The split pattern of these tokenizers starts a new word at the first space of every run of
white space, so a text without adjacent white space can be cut before each space and its
pieces encoded one by one.  Most pieces recur, so each is encoded once and remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

# Pieces remembered by one Python worker; at about 200 bytes each this bounds the memory.
REMEMBERED = 1_600_000


class PieceCache:
    """Remembers a value for every piece (written without its leading space).

    ``encode`` maps a list of strings to their values.  ``specials`` are strings that the
    tokenizer recognises anywhere in a text; texts holding one are left to the caller."""

    def __init__(self, encode: Callable[[list[str]], list], specials: Iterable[str]):
        self.encode, self.specials, self.known = encode, tuple(specials), {}

    def values(self, texts: Sequence[str]) -> list[list | None]:
        """Per text the values of its pieces in order, or None if it cannot be cut at spaces."""
        cut = [t.split(" ") for t in texts]
        new = set().union(*cut).difference(self.known)
        edgy = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        new = list(new - edgy)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*cut) - edgy)
        self.known.update(zip(new, self.encode([" " + p for p in new])))
        heads = self.encode([c[0] for c in cut])
        out = []
        for text, pieces, head in zip(texts, cut, heads):
            if (edgy and not edgy.isdisjoint(pieces)) or any(s in text for s in self.specials):
                out.append(None)
            else:
                out.append([head, *map(self.known.__getitem__, pieces[1:])])
        return out
