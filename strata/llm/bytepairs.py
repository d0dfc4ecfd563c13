"""Byte-pair encodings from rank files."""

from __future__ import annotations

import base64
import functools
import re

import tiktoken

#: The vocabularies' only special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space as the pattern below sees it, too long to leave to it.
_LONG = 100_000
_LONG_SPACES = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{_LONG},}}")
#: How texts are split before pairs are merged: the pattern that the vocabularies were made with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_pair_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The worker's encoding of a rank file, kept from task to task."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """Token ids of a text of any length. With ``special``, the end-of-text mark in it gets its own id.

    The splitting pattern overflows on white space of a million characters. Such a run
    is one piece, but for its last character, which goes with what follows it.
    """

    def plain(part: str) -> list[int]:
        if special and END_OF_TEXT in part:
            return encoding.encode(part, allowed_special="all")
        return encoding.encode_ordinary(part)

    if len(text) < _LONG:
        return plain(text)
    ids, at = [], 0
    for run in _LONG_SPACES.finditer(text):
        followed = run.end() < len(text) and not (special and text.startswith(END_OF_TEXT, run.end()))
        end = run.end() - followed
        ids += plain(text[at : run.start()]) + encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + plain(text[at:])
