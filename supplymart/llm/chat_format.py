"""Conversations as token ids with a loss mask, and back.

A turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three control
strings are reserved ids behind the vocabulary. Roles and texts are encoded
separately as ordinary text, so no token spans a boundary and nothing that a
text says can turn into a control id. In the readable form the same holds
because ``<|`` inside a text is written ``<\\|``; a text's own ``<\\|`` gets one
more backslash, which makes the escape reversible for every text.

The loss mask covers the text of assistant turns and nothing else. Its bounds
are prefix sums of the segments' lengths.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED_ROLE = "assistant"

_ESCAPE = re.compile(r"<(\\*)\|")
_UNESCAPE = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``input_ids``, ``loss_mask``.

    Turns are ordered by ``turn``, then role and text, so rows that repeat a
    turn number keep a stable order; null turns come first. Null roles and
    texts are empty. Rows without a ``conv_id`` form one conversation with a
    null id. Other columns are left out.
    """

    @F.pandas_udf("input_ids array<int>, loss_mask array<boolean>")
    def assemble(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        start, sep, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        for roles, texts in batches:
            rows = []
            for role, text in zip(roles, texts):
                encoded = tokenizer.encode_batch([escape(s) for pair in zip(role, text) for s in pair],
                                                 add_special_tokens=False)
                segments = []
                for r, t in zip(encoded[::2], encoded[1::2]):
                    segments += [[start], r.ids, [sep], t.ids, [end]]
                ends = np.cumsum([len(s) for s in segments])
                mask = np.zeros(ends[-1], dtype=bool)
                for i, r in enumerate(role):
                    if r == LEARNED_ROLE:
                        mask[ends[5 * i + 2]:ends[5 * i + 3]] = True
                rows.append((np.concatenate(segments).astype(np.int32), mask))
            yield pd.DataFrame(rows, columns=["input_ids", "loss_mask"])

    turns = F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", assemble("turns.role", "turns.text").alias("formatted"))
            .select("conv_id", "formatted.*"))


def read_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read token ids back: ``conv_id``, ``turns`` (role, text), ``learned`` (the
    texts under the loss mask, in order) and ``rendered`` (the readable form)."""

    @F.pandas_udf("turns array<struct<role string, text string>>, learned array<string>, rendered string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        first = tokenizer.get_vocab_size()
        for all_ids, masks in batches:
            rows = []
            for ids, mask in zip(all_ids, masks):
                ids, mask = np.asarray(ids), np.asarray(mask, dtype=np.int8)
                controls = np.flatnonzero(ids >= first)
                # Between each control id and the next lies one segment, perhaps an empty one.
                segments = tokenizer.decode_batch([ids[a + 1:b] for a, b in zip(controls, [*controls[1:], len(ids)])],
                                                  skip_special_tokens=False)
                rendered = "".join(CONTROLS[ids[at] - first] + s for at, s in zip(controls, segments))
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in zip(segments[::3], segments[1::3])]
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
                learned = tokenizer.decode_batch([ids[a:b] for a, b in zip(edges[::2], edges[1::2])],
                                                 skip_special_tokens=False)
                rows.append((turns, [unescape(t) for t in learned], rendered))
            yield pd.DataFrame(rows, columns=["turns", "learned", "rendered"])

    return (formatted.select("conv_id", read("input_ids", "loss_mask").alias("back"))
            .select("conv_id", "back.*"))


def conversation_digests(back: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of conversations that ``read_conversations`` returned."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("rendered").cast("long").alias("formatted_chars"))
