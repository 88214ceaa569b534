"""Byte-pair tokenizers with a rank vocabulary, safe for texts of any length."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

#: How a text is cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of so many blanks overflow the stack of the pattern's search, so they are cut out before it.
LONG_BLANK = 50_000
_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)


def read_rank_file(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a token in base 64 and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, content.splitlines()))}


def read_byte_level_json(content: str) -> dict[bytes, int]:
    """The tokens of a byte-level tokenizer file, without the special ones.

    Such files write bytes that are visible as Latin-1 characters as those, and the others, in order, as the
    characters from 256 on.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    data = json.loads(content)
    special = {t["content"] for t in data["added_tokens"] if t["special"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in data["model"]["vocab"].items() if token not in special}


class BytePairs:
    """Encodes texts as token ids, in which a token's id is also its merge rank.

    ``pattern`` must cut a run of blanks as ``SPLIT_PATTERN`` does: all of it but the last one before a word is one piece.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        import tiktoken

        self._texts = tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._pieces = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; strings that look like special tokens are plain text."""
        if len(text) < LONG_BLANK:
            return self._texts.encode_ordinary(text)
        return [token for part in self._parts(text) for token in part]

    def _parts(self, text: str) -> Iterator[list[int]]:
        start = 0
        for blanks in _BLANKS.finditer(text):
            end = blanks.end() if blanks.end() == len(text) else blanks.end() - 1
            yield self._texts.encode_ordinary(text[start : blanks.start()])
            yield self._pieces.encode_ordinary(text[blanks.start() : end])
            start = end
        yield self._texts.encode_ordinary(text[start:])
