"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools

import numpy as np

# How such vocabularies cut a text before merging bytes: English contractions, then runs of
# letters, digits or signs with one space before them, then white space.
CUT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=1)
def encoding(ranks_path: str):
    """The tokenizer of a rank file (base64 token and id per line), loaded once per process."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=CUT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Ids of a text; strings of special tokens count as ordinary text."""
    return np.array(encoding(ranks_path).encode_ordinary(text), dtype="<u4")
