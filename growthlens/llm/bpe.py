"""Byte-pair encoding of texts, and decoding back to vocabulary strings.

A word starts as a doubly linked list of one symbol per byte.  A priority
queue holds the rank of every mergeable neighbour pair; the lowest rank (the
leftmost, at a tie) is merged first.  A merge changes its neighbours, so queue
entries that no longer describe a live pair are skipped when they come up.
Decoding joins the vocabulary strings of the identifiers.

The vocabulary file is a ``tokenizers`` JSON file of the kind that lower-cases
text, drops white space and marks the end of a word with a suffix.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import sys
import unicodedata
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from growthlens.llm.batches import broadcast_text, map_batches

VOCABULARY_FILE = "word_bpe_49k.json"
# How many chunks of text, and how many words, a worker remembers with their encoding.
REMEMBERED = 120_000
# Longer ones are not remembered, so the memory stays small.
LONGEST_REMEMBERED = 48
# Characters that Python's str.split() takes for white space, but Unicode does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


@lru_cache
def category_ranges(first_letter: str) -> str:
    """Regular-expression ranges of all characters whose general category starts so."""
    runs = groupby(range(sys.maxunicode + 1), lambda i: unicodedata.category(chr(i))[0] == first_letter)
    ends = [(run[0], run[-1]) for inside, run in ((k, list(g)) for k, g in runs) if inside]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ends)


def vocabulary_strings(content: bytes) -> list[str]:
    """The string of each identifier in a vocabulary file."""
    spec = json.loads(content)
    strings = {i: s for s, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [strings.get(i, "") for i in range(max(strings) + 1)]


def joined_strings(ids: bytes, strings: list[str]) -> str:
    """The text of packed identifiers: their strings, joined by one space."""
    return " ".join(map(strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Encoder:
    """Encoder for one vocabulary file."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.inner = [vocab[c] for c in characters]
        self.final = [vocab[c + suffix] for c in characters]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        for mark, ranges in ((r"\p{L}", category_ranges("L")), (r"\p{N}", category_ranges("N")),
                             (r"\s", r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")):
            pattern = pattern.replace(mark, ranges)
        self.pieces = re.compile(pattern).findall
        self.at_specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.known_chunk = lru_cache(REMEMBERED)(self.chunk)
        self.known_word = lru_cache(REMEMBERED)(self.word)

    def word(self, word: str) -> bytes:
        """Packed identifiers of one word: merge the best-ranked live pair until none is left."""
        data = word.encode("utf-8")
        n, rules = len(data), self.merges
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.final[data[-1]]
        queue = [(*found, i) for i in range(n - 1) if (found := rules.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(queue)
        before, after = list(range(-1, n)), list(range(1, n + 1))
        while queue:
            _, merged, i = heapq.heappop(queue)
            j = after[i]
            # Stale: the symbol is gone, or it or its neighbour has changed since.
            if symbols[i] < 0 or j >= n or rules.get((symbols[i], symbols[j]), (0, -1))[1] != merged:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = j = after[j]
            before[j] = i
            if j < n and (found := rules.get((merged, symbols[j]))):
                heapq.heappush(queue, (*found, i))
            if (h := before[i]) >= 0 and (found := rules.get((symbols[h], merged))):
                heapq.heappush(queue, (*found, h))
        ids = [s for s in symbols if s >= 0]
        return struct.pack(f"<{len(ids)}I", *ids)

    def chunk(self, chunk: str) -> bytes:
        """Packed identifiers of a text without spaces."""
        # Each capital sigma becomes the same small one, wherever it stands in its word.
        plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return b"".join([self.known_word(w) if len(w) <= LONGEST_REMEMBERED else self.word(w)
                         for w in self.pieces(plain.lower())])

    def encode(self, text: str, specials: bool = True) -> bytes:
        """Identifiers of a text as little-endian unsigned 32-bit integers.

        Unless ``specials``, strings of special tokens are ordinary text.
        """
        if specials and any(s in text for s in self.special):
            return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self.encode(part)
                            for part in self.at_specials(text))
        # No piece of the pre-tokenizer holds white space, so each chunk between spaces stands for itself.
        chunks = [text] if any(s in text for s in SEPARATORS) else text.split()
        return b"".join([self.known_chunk(c) if len(c) <= LONGEST_REMEMBERED else self.chunk(c) for c in chunks])


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of each row of ``docs`` (doc_id, text).

    With ``decoded``, the same pass also decodes them, into a column of that
    name.  Null and empty texts have no identifiers.  Repeated rows stay
    repeated, and a null doc_id stays null.
    """
    shared = broadcast_text(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def make():
        coder = Encoder(shared.value)
        strings = vocabulary_strings(shared.value) if decoded else []

        def run(frame: pd.DataFrame) -> pd.DataFrame:
            ids = [coder.encode(t) if t else b"" for t in frame["text"]]
            out = pd.DataFrame({"doc_id": frame["doc_id"], "ids": ids})
            return out.assign(decoded=[joined_strings(i, strings) for i in ids]) if decoded else out

        return run

    schema = f"doc_id {kind}, ids binary" + ", decoded string" * decoded
    return map_batches(docs.select("doc_id", "text"), make, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to rows (doc_id, ids)."""
    shared = broadcast_text(encoded.sparkSession, vocabulary)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def make():
        strings = vocabulary_strings(shared.value)
        return lambda frame: frame.assign(decoded=[joined_strings(i, strings) if i else "" for i in frame["ids"]])

    return map_batches(encoded.select("doc_id", "ids"), make, f"doc_id {kind}, ids binary, decoded string")
