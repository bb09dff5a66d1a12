"""Fast exact encoding of whole texts with a byte-level BPE tokenizer.

A byte-level BPE splits text within every white-space run so that a word
starts with one space or none, and between letters and punctuation.  The ids
of a text are therefore the ids of its words put together.  Each worker
encodes a word once and reuses its ids, which is about three times as fast as
encoding every text from scratch.  Texts in which spaces or line breaks are
doubled are encoded in one piece."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
_MARKS = (",", ".")
#: Ends a word in the joined text of new words; such a text is split at its id.
_BREAK = "\r"


def tokenizer_bytes(folder: str | None = None) -> bytes:
    """The tokenizer's file, read where the job is planned and shipped with
    the tasks, so executors need no copy.  ``folder`` defaults to the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        return f.read()


class WordEncoder:
    """Encodes lists of texts, keeping the ids of about ``capacity`` words (some
    200 bytes each)."""

    def __init__(self, tokenizer: bytes, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        self._break = self._ids([_BREAK])[0][0]
        self._marks = {m: self._ids([m])[0][0] for m in _MARKS}
        self._capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self._at: dict[str, int] = {}
        self._flat = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 18, np.int64)  # [k] is where word k starts, [k + 1] where it ends

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self._tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)

    def _gather(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words, one after the other, and where each ends."""
        starts = self._ends[at]
        lengths = self._ends[at + 1] - starts
        ends = np.cumsum(lengths)
        return self._flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)], ends

    def _store(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        first, base = len(self._at), self._ends[len(self._at)]
        while base + len(ids) > len(self._flat):
            self._flat = np.concatenate([self._flat, np.zeros_like(self._flat)])
        while first + len(words) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._flat[base:base + len(ids)] = ids
        self._ends[first + 1:first + 1 + len(words)] = base + ends
        self._at.update(zip(words, range(first, first + len(words))))

    def _learn(self, words: dict[str, None]) -> None:
        """Encode new words; one with a comma or full stop behind a letter has
        the ids of the word without it and then the mark's."""
        marked = [w for w in words if w[-1:] in _MARKS and w[-2:-1].isalpha()]
        plain = dict.fromkeys(w[:-1] for w in marked if w[:-1] not in self._at) | words
        for word in marked:
            del plain[word]
        odd = [w for w in plain if _BREAK in w]
        for word, ids in zip(odd, self._ids([w if w[:1] == "\n" else " " + w for w in odd])):
            del plain[word]
            self._store([word], np.array(ids, np.uint32), np.array([len(ids)]))
        texts = [w if w[:1] == "\n" else " " + w for w in plain]
        ids = np.fromiter(chain.from_iterable(self._ids(
            [_BREAK.join(texts[k:k + 2000]) + _BREAK for k in range(0, len(texts), 2000)])), np.uint32)
        breaks = np.flatnonzero(ids == self._break)
        self._store(list(plain), np.delete(ids, breaks), breaks - np.arange(len(breaks)))
        if marked:
            ids, ends = self._gather(np.array([self._at[w[:-1]] for w in marked]))
            marks = np.array([self._marks[w[-1]] for w in marked], np.uint32)
            self._store(marked, np.insert(ids, ends, marks), ends + np.arange(1, len(ends) + 1))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for null."""
        if len(self._at) > self._capacity:
            self._forget()
        words: list[str] = []
        counts, whole = [], {}
        for k, text in enumerate(texts):
            own = ("\n" + text).replace("\n", " \n").split(" ")[1:] if text else []
            if own and ("" in own or "\n" in own or text[0].isspace() or text[-1].isspace()):
                whole[k], own = np.array(self._ids([text])[0], np.uint32), []
            words += own
            counts.append(len(own))
        at = np.fromiter(map(self._at.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            missing = [words[k] for k in unknown]
            self._learn(dict.fromkeys(missing))
            at[unknown] = np.fromiter(map(self._at.__getitem__, missing), np.int64, len(missing))
        ids, ends = self._gather(at)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        # The line break put before each text is its first id.
        return [whole[k] if k in whole else ids[bounds[k] + (counts[k] > 0):bounds[k + 1]]
                for k in range(len(texts))]


def worker_encoder(tokenizer: bytes, capacity: int = 600_000) -> WordEncoder:
    """This Python worker's encoder.  It hangs on the installed tokenizers
    module because task functions bring their own copy of this one; so the
    next task in the same worker finds the words learned before."""
    import tokenizers

    known = tokenizers.__dict__.setdefault("_word_encoders", {})
    key = hash(tokenizer), capacity
    if key not in known:
        known.clear()
        known[key] = WordEncoder(tokenizer, capacity)
    return known[key]
