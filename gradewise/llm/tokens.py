"""Token ids of whole texts, computed once per distinct word.

A byte-level BPE vocabulary splits a text by a pattern before it merges anything, and no match of that
pattern runs from a visible character into white space.  A text is therefore cut before every run of
white space, and each piece is encoded by itself and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from weakref import WeakSet

import numpy as np
import pyarrow as pa

#: The characters that Unicode counts as white space.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Remembered pieces above which a worker starts anew, and the longest that is remembered.
KNOWN_LIMIT, KNOWN_CHARS = 1_000_000, 64


class WordEncoder:
    """Encodes texts with ``encode_new``, which pairs each of a list of pieces with its ids as 32-bit integers."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[tuple[str, bytes]]]):
        self.encode_new, self.known = encode_new, {}
        _ENCODERS.add(self)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [PIECE.findall(x) for x in texts]
        met = set().union(*split)
        if len(self.known) > KNOWN_LIMIT:
            self.known.clear()
        new = [p for p in met if p not in self.known]
        self.known.update(self.encode_new(new))
        found = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for p in new:
            if len(p) > KNOWN_CHARS:
                del self.known[p]
        return found


_ENCODERS: WeakSet[WordEncoder] = WeakSet()


def forget_pieces() -> None:
    """Free what earlier tasks of this worker remembered; a worker lives on from one stage to the next."""
    for encoder in _ENCODERS:
        encoder.known.clear()


def list_array(rows: list[bytes]) -> pa.ListArray:
    """An Arrow array of integer lists from each row's 32-bit integers."""
    offsets = np.cumsum([0, *[len(x) // 4 for x in rows]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
