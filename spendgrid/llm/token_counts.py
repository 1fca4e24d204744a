"""Token counts of texts under a word-level BPE vocabulary, without making any tokens.

Byte-pair merging starts from a word's single symbols and joins the adjacent pair
that comes first in the merge table, again and again.  Each merge leaves one
symbol less, so a word has as many tokens as symbols at the start minus merges.
A heap holds the pairs by rank and a linked list the symbols that are left, so a
word of n symbols takes about n log n steps, however long it is.

The vocabulary drops white space and never joins what it separates.  So a text's
count is the sum over its stretches between blanks, most of which have been
counted before: each Python worker remembers them, within a fixed bound.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Stretches of text that a worker remembers, and the length up to which it does.
REMEMBERED = 1_000_000
REMEMBERED_BYTES = 48

_counters: dict[str, "TokenCounter"] = {}


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once no adjacent pair has a rank; the lowest rank merges first, then the leftmost."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    left = end
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        # A rank belongs to one pair, so an entry is out of date if the pair at its place has another rank now.
        if j >= end or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = j = after[j]
        left -= 1
        if j < end:
            before[j] = i
            if (rank := ranks.get((symbols[i], symbols[j]))) is not None:
                heappush(heap, (rank, i))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h))
    return left


class TokenCounter(dict):
    """The number of tokens of each stretch of UTF-8 text between blanks, worked out when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.suffix = spec["model"].get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError(f"{path} isn't a vocabulary whose words end in a mark of their own")
        library = Tokenizer.from_file(path)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.ranks = {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))
        self.words: dict[str, int] = {}

    def word(self, word: str) -> int:
        n = self.words.get(word)
        if n is None:
            n = merged_length([*word[:-1], word[-1] + self.suffix], self.ranks)
            if len(word) <= REMEMBERED_BYTES:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = n
        return n

    def __missing__(self, stretch: bytes) -> int:
        text = stretch.decode("utf-8")
        # A special token's string is one token wherever it stands.
        n = len(self.special.findall(text))
        for part in self.special.split(text) if n else (text,):
            n += sum(self.word(word) for word, _ in self.split(self.normalize(part)))
        if len(stretch) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = n
        return n

    def count(self, text: bytes) -> int:
        return sum(map(self.__getitem__, text.split()))


def token_counter(path: str) -> TokenCounter:
    """The counter for a vocabulary file, loaded once in each process."""
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The length of every text: its id, ``n_bytes`` in UTF-8 and ``n_tokens``.

    Tokens are those of the ``tokenizers`` library for the file ``vocabulary``, without begin or end marks;
    special tokens spelled out in a text count as one each.  A null text is empty and has none.  Rows stay as
    they are, repeated ones and those with a null id included.  Other columns are ignored.
    """
    vocabulary = vocabulary or default_vocabulary()
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(vocabulary).count
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1).cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.fromiter(map(len, texts), np.int64, len(texts))),
                pa.array(np.fromiter(map(count, texts), np.int64, len(texts)))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(work, schema)
