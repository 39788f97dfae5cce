"""Token counts of whole texts under a byte-level BPE vocabulary.

Most pre-tokens of ordinary text are vocabulary entries. Once per worker
process, every vocabulary string is merged alone; those that come back as one
token are proven whole, and a text's pre-tokens found among them count one
token each without any merging. Only the rest are merged, and frequent ones
are remembered.

Counts equal those of the ``tokenizers`` library for the same file, without
added begin or end tokens: a special token's string inside a text counts as
one token, which is that library's default.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Merged pre-tokens that a worker remembers. Beyond it they are merged again
# each time, so the limit bounds memory and never changes a count.
REMEMBERED = 400_000

# Characters of one slice of a long text; a slice's pre-tokens are held at once.
SLICE = 1_000_000

# White space as the library's patterns have it; Python's also counts U+001C to U+001F.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SLICE_END = re.compile(r"(?<=\S) (?=\S)")


class _Costs(dict):
    """Tokens of each pre-token; missing ones are merged when first asked for."""

    def __init__(self, merge):
        super().__init__()
        self._merge = merge

    def __missing__(self, piece: str) -> int:
        n = len(self._merge(piece.encode()))
        if len(self) < REMEMBERED:
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens for one ``tokenizers`` file of kind byte-level BPE."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [a + b for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        ids = [model["vocab"][s] for s in steps]
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or ids != sorted(ids):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary in merge order")

        self._pre_tokenizer = Tokenizer.from_file(path).pre_tokenizer
        special = {t["content"] for t in spec["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        to_byte = _byte_alphabet()
        ranks = {bytes(to_byte[c] for c in s): i for s, i in model["vocab"].items() if s not in special}
        merge = tiktoken.Encoding("pieces", pat_str=r".", mergeable_ranks=ranks,
                                  special_tokens={})._core_bpe.encode_single_piece
        self._costs = _Costs(merge)
        for token, i in ranks.items():
            if merge(token) == [i]:
                try:
                    self._costs[token.decode()] = 1
                except UnicodeDecodeError:
                    pass  # part of a character: never a whole pre-token
        self._find = self._pattern().findall

    def _pattern(self) -> re.Pattern:
        """The vocabulary's split pattern, with letters and digits as its library
        classes them, for characters up to U+FFFF."""
        chars = "".join(c for c in map(chr, range(33, 0x10000)) if not c.isspace() and not "\ud800" <= c <= "\udfff")
        split = lambda s: self._pre_tokenizer.pre_tokenize_str(s)
        kinds = {"a": [], "1": []}
        for _, (start, end) in split(chars):
            for known, runs in kinds.items():
                if len(split(known + chars[start])) == 1:
                    runs.append(f"{re.escape(chars[start])}-{re.escape(chars[end - 1])}")
        letter, digit = "".join(kinds["a"]), "".join(kinds["1"])
        return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{WHITE}{letter}{digit}]+"
                          rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

    def count(self, text: str) -> int:
        if self._special and (found := self._special.findall(text)):
            return len(found) + sum(map(self._count_plain, self._special.split(text)))
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        total, start = 0, 0
        while len(text) - start > SLICE and (cut := _SLICE_END.search(text, start + SLICE)):
            total += self._count_slice(text[start:cut.start()])
            start = cut.start()
        return total + self._count_slice(text[start:])

    def _count_slice(self, text: str) -> int:
        if text and max(text) > "\uffff":
            pieces = [text[a:b] for _, (a, b) in self._pre_tokenizer.pre_tokenize_str(text)]
        else:
            pieces = self._find(text)
        return sum(map(self._costs.__getitem__, pieces))


def _byte_alphabet() -> dict[str, int]:
    """Byte of each character that stands for one in the vocabulary file:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text; a null text counts as empty and has none."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Every row stays, repeated ones too; null and empty texts have no bytes and
    no tokens. A column of the input that has one of these names is replaced.
    ``tokenizer_path`` must be readable on every executor.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_count(F.col(text), tokenizer_path),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
