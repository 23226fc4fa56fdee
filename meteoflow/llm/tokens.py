"""Token ids from a stored tokenizer, with the ids of words that come again kept for reuse."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from meteoflow.llm.hashing import span_hashes

#: Places for the pieces whose ids a Python process keeps, and ids kept at most before it starts anew.
PLACES, IDS_KEPT = 1 << 21, 1 << 24
#: Marks before which the tokenizers part a word.
MARKS = np.isin(np.arange(256), np.frombuffer(b".,!?|*#$%&", np.uint8))
LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: ASCII white space, and the first three bytes of any other.
BLANKS = np.array([chr(i).isspace() for i in range(128)] + [False] * 128)
WIDE_BLANKS = np.array([int.from_bytes(chr(i).encode().ljust(3, b"\0")) for i in range(128, 1 << 16) if chr(i).isspace()])
#: A piece that is one word for every tokenizer.
WORD = re.compile("[ ][A-Za-zÀ-ÖØ-öø-ÿ]+")


def cuts(text: np.ndarray) -> np.ndarray:
    """Whether the tokenizers part UTF-8 text before each byte, whatever stands around.

    They do before a space that a visible character follows, and between a
    Latin letter and one of some marks.
    """
    out, ahead = np.zeros(len(text), bool), np.append(text, np.zeros(3, np.uint8))
    at = np.flatnonzero(text == 32)
    following = ahead[at + 1]
    seen = ~BLANKS[following] & (following > 0)
    wide = np.flatnonzero(following >= 0xC2)
    one, two, three = (ahead[at[wide] + i].astype(np.int64) for i in (1, 2, 3))
    seen[wide] = ~np.isin(one << 16 | two << 8 | np.where(one < 0xE0, 0, three), WIDE_BLANKS)
    out[at[seen]] = True
    at = np.flatnonzero(MARKS[text])
    at = at[at > 1]
    before, lead = text[at - 1], text[at - 2]
    accented = (lead >= 0xC3) & (lead <= 0xC8) & ~((lead == 0xC3) & ((before == 0x97) | (before == 0xB7)))
    out[at[LETTERS[before] | accented & (before >= 0x80)]] = True
    return out


class Encoder:
    """Ids of whole texts exactly as the tokenizer gives them, without added special tokens.

    Texts are cut where the tokenizers cut them anyway, and the ids of pieces
    met before are looked up by hash, whole batches at once. A text that holds
    one of the tokenizer's special strings is encoded in one go.
    """

    def __init__(self, description: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(description)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(PLACES, np.uint64)
        self.first, self.count = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece. Single words skip what the tokenizer does for texts of any kind."""
        plain = [i for i, p in enumerate(pieces) if WORD.fullmatch(p)]
        text = "".join(pieces[i] for i in plain)
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if plain else []
        if len(words) != len(plain):
            plain, words = [], []
        out: list = [None] * len(pieces)
        for i, (word, _) in zip(plain, words, strict=True):
            out[i] = [t.id for t in self.tokenizer.model.tokenize(word)]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            out[i] = e.ids
        return out

    def keep(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Add ids to those kept; returns where each list begins and its length."""
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        end = self.used + int(count.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.int32)])
        self.ids[self.used: end] = np.fromiter(chain.from_iterable(ids), np.int32, end - self.used)
        first, self.used = self.used + np.cumsum(count) - count, end
        return first, count

    def __call__(self, texts: Iterable[str]) -> list[np.ndarray]:
        texts = list(texts)
        if self.used > IDS_KEPT:
            self.forget()
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        alone = self.tokenizer.encode_batch_fast([texts[i] for i in whole], add_special_tokens=False)
        for i in whole:
            texts[i] = ""
        coded = [t.encode() for t in texts]
        text = b"".join(coded)
        ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        raw = np.frombuffer(text, np.uint8)
        cut = cuts(raw)
        cut[np.concatenate([[0], ends])[: -1][np.diff(ends, prepend=0) > 0]] = True
        begins = np.flatnonzero(cut)
        hashes = span_hashes(raw, begins)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        first, count = self.first[place], self.count[place]
        missed = np.flatnonzero(self.hashes[place] != hashes)
        if len(missed):
            new, at, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            stops = np.append(begins[1:], len(raw))
            at = missed[at]
            found = self.keep(self.encode([text[a:b].decode() for a, b in zip(begins[at].tolist(), stops[at].tolist(), strict=True)]))
            first[missed], count[missed] = (x[which] for x in found)
            there, own = np.unique(place[at], return_index=True)  # one piece to a place
            self.hashes[there], self.first[there], self.count[there] = new[own], found[0][own], found[1][own]
        upto = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(first - upto[:-1], count) + np.arange(upto[-1])]
        out = np.split(ids, upto[np.searchsorted(begins, ends)][:-1]) if texts else []
        for i, e in zip(whole, alone, strict=True):
            out[i] = np.array(e.ids, np.int32)
        return out


_encoders: dict[int, Encoder] = {}


def encoder(description: Broadcast) -> Encoder:
    """This process's encoder for a broadcast description."""
    key = zlib.crc32(description.value.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(description.value)
    return _encoders[key]


def tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Broadcast the description of a tokenizer file of a few megabytes; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
