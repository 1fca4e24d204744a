"""Token ids of texts from a byte-level BPE vocabulary file.

The file is the ``tokenizers`` library's JSON.  Its merge table also drives
``tiktoken``, which gives the same ids several times faster; texts that spell
out a special token go through ``tokenizers`` itself, which knows those.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The split pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[str, "Encoder"] = {}


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _letters() -> dict[str, int]:
    """The vocabulary's letter for each byte: printable bytes stand for themselves, others follow from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        letters = _letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(path)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; a null text has none."""
        if not text:
            return np.zeros(0, np.uint32)
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


def encoder(path: str) -> Encoder:
    """The encoder for a vocabulary file, loaded once in each process."""
    if path not in _loaded:
        _loaded[path] = Encoder(path)
    return _loaded[path]


def token_chunks(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int,
                 limit: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Group documents into chunks of about ``limit`` tokens: (document ids, token count of each, all tokens).

    Every document ends in ``end_id``.  Batches hold a document's id, then its text.
    """
    keys, tokens, held = [], [], 0
    encode = encoder(vocabulary).encode
    end = np.array([end_id], np.uint32)
    kind = None
    for batch in batches:
        kind = batch.column(0).type
        for key, text in zip(batch.column(0), batch.column(1)):
            ids = np.concatenate([encode(text.as_py()), end])
            keys.append(key.as_py())
            tokens.append(ids)
            held += len(ids)
            if held >= limit:
                yield pa.array(keys, kind), np.array([len(t) for t in tokens]), np.concatenate(tokens)
                keys, tokens, held = [], [], 0
    if keys:
        yield pa.array(keys, kind), np.array([len(t) for t in tokens]), np.concatenate(tokens)


def binary_column(data: np.ndarray, item_lengths: np.ndarray) -> pa.Array:
    """A binary Arrow column whose items are consecutive runs of ``data``, without copying them."""
    ends = np.concatenate([[0], np.cumsum(item_lengths)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(item_lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
