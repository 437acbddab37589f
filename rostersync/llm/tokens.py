"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"
#: The one special token of the vocabulary; a text that spells it out gets its id.
SPECIAL = {"<|endoftext|>": 50_256}
#: A run of so much white space is encoded apart: the pattern's backtracking fails on about a million characters.
LONG_BLANK = 100_000
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A long run as the pattern cuts it: the last character goes with what follows, unless that is a special token or the end.
_LONG_RUN = re.compile(
    rf"(?<![{_BLANK}])[{_BLANK}]{{{LONG_BLANK},}}(?:(?={'|'.join(map(re.escape, SPECIAL))}|\Z)|(?=[{_BLANK}][^{_BLANK}]))"
)


@lru_cache(2)
def encoding(folder: str | None = None, vocabulary: str = VOCABULARY) -> tiktoken.Encoding:
    """The encoding in ``<folder>/<vocabulary>.tiktoken``; the folder is by default $TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{vocabulary}.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, coder: tiktoken.Encoding) -> np.ndarray:
    """The ids of a text (uint32); none for NULL."""
    text = text or ""
    parts, start = [], 0
    for run in _LONG_RUN.finditer(text) if len(text) >= LONG_BLANK else ():
        parts.append(coder.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        parts.append(np.array(coder._encode_single_piece(run[0]), np.uint32))
        start = run.end()
    rest = coder.encode_to_numpy(text[start:], allowed_special="all")
    return np.concatenate([*parts, rest]) if parts else rest
