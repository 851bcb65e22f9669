"""Token ids of a byte-level BPE vocabulary, as its library gives them, but faster.

The vocabulary comes from a ``tokenizers`` file whose ids follow the order of
its merges; ``tiktoken`` then finds the same ids in a fraction of the time.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

#: How texts are cut into pieces before merging.  ``++`` never gives characters
#: back, so that a run of millions of letters needs no stack.
PIECES = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
          r"|\s++$|\s+(?!\S)|\s")
_PART = 1 << 20
#: White space after anything else always starts a piece.  Python also counts the
#: control characters U+001C to U+001F as white space, the patterns do not.
_CUT = re.compile(r"(?<=\S)(?=[^\S\x1c-\x1f])")


def byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for
    the characters from U+0100 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteTokens:
    """Encodes whole texts by the vocabulary of a ``tokenizers`` file.

    With ``specials`` their strings in a text become special tokens, as is that
    library's default; without, they are ordinary text.
    """

    def __init__(self, definition: str, specials: bool = True):
        import tiktoken

        parsed, letters = json.loads(definition), byte_alphabet()
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): number
                 for token, number in parsed["model"]["vocab"].items() if token not in added}
        self.tokens = {number: token for token, number in ranks.items()}
        self._definition, self._specials = definition, specials
        self._encoding = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks,
                                           special_tokens=added if specials else {})

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space without end: beyond the stack of tiktoken's patterns
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(self._definition)
            tokenizer.encode_special_tokens = not self._specials
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, long ones in parts of about a million characters."""
        if len(text) <= _PART:
            return self._encode(text)
        parts, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + _PART)
            end = cut.start() if cut else len(text)
            parts.append(self._encode(text[start:end]))
            start = end
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def byte_tokens(definition: str, specials: bool = True) -> ByteTokens:
    """An encoder, kept for a Python worker's later tasks."""
    return ByteTokens(definition, specials)
