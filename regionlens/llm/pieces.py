"""Tokens of whole texts from the tokens of their distinct pieces.

A text is cut only where no pre-token of the supported tokenizers can span the
cut (see `piece_starts`), so the library has to encode each distinct piece
once and the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import functools
import json

import numpy as np

from regionlens.llm.textscan import byte_codes, span_hashes

# What a byte is, one bit for each property.
_PRINTED, _LETTER, _BLANK, _FEED, _LATIN = 1, 2, 4, 8, 16
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] |= _PRINTED
_KIND[65:91] |= _LETTER
_KIND[97:123] |= _LETTER
_KIND[[9, 10, 11, 12, 13, 32]] |= _BLANK
_KIND[10] |= _FEED
_KIND[0xC3] |= _LATIN  # first byte of U+00C0 to U+00FF

# Pieces handed to the library at once; few large calls cost less than many small ones.
CALL_PIECES = 20_000


def piece_starts(buf: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where pieces start. Texts flagged in `whole` stay in one piece.

    A cut lies before white space that follows a printed character, before a
    printed character that follows a lone line feed, and between an ASCII
    letter and a following ASCII digit or sign. Characters U+00C0 to U+00FF
    count as printed; other non-ASCII characters never touch a cut.
    """
    if not len(buf):
        return np.zeros(0, np.int64)
    kind = np.zeros(len(buf) + 2, np.uint8)
    np.take(_KIND, buf, out=kind[2:])
    ended = np.zeros(len(buf) + 2, bool)              # at the last byte of a printed character
    ended[1:] = ((kind[1:] & _PRINTED) | (kind[:-1] & _LATIN)) != 0
    here, before = kind[2:], kind[1:-1]
    cut = ((here & _BLANK) != 0) & ended[1:-1]
    cut |= ((before & _FEED) != 0) & ended[:-2] & ((here & (_PRINTED | _LATIN)) != 0)
    cut |= ((before & _LETTER) != 0) & ((here & (_PRINTED | _LETTER)) == _PRINTED)
    for i in np.flatnonzero(whole):
        cut[offsets[i]:offsets[i + 1]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids of texts, remembering the pieces it has met.

    At most about `max_pieces` pieces are remembered; beyond that the memory
    starts anew, which changes only the time taken.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 2_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(tokenizer_json)
        self.added = [t["content"] for t in parts.get("added_tokens", [])]
        # A raw special token separates pieces in one call to the library.
        self.separator = next((t for t in parts.get("added_tokens", [])
                               if t["special"] and not (t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"])), None)
        self.codes = byte_codes(fold_case='"Lowercase"' in json.dumps(parts.get("normalizer")))
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, pieces: list[bytes], joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of each."""
        texts = [p.decode("utf-8") for p in pieces]
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast([self.separator["content"].join(texts)],
                                                            add_special_tokens=False)[0].ids, np.int32)
            ends = np.append(np.flatnonzero(ids == self.separator["id"]), len(ids))
            counts = np.diff(ends, prepend=-1) - 1
            return ids[ids != self.separator["id"]], counts
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.int32), np.array([len(ids) for ids in each], np.int64)

    def _learn(self, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, buf: np.ndarray) -> None:
        raw = buf.tobytes()
        ids, counts, at = [self.ids], [], []
        used = len(self.ids)
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        found = any(a.encode() in raw for a in self.added)
        special = [found and any(a.encode() in p for a in self.added) for p in pieces]
        order = [i for i, s in enumerate(special) if not s] + [i for i, s in enumerate(special) if s]
        plain = len(pieces) - sum(special)
        groups = [order[i:min(i + CALL_PIECES, plain)] for i in range(0, plain, CALL_PIECES)] + [[i] for i in order[plain:]]
        for group in groups:
            got, n = self._encode([pieces[i] for i in group], self.separator is not None and not special[group[0]])
            ids.append(got)
            counts.append(n)
            at.append(used + np.cumsum(n) - n)
            used += len(got)
        keys = keys[order]
        by = np.argsort(keys)
        place = np.searchsorted(self.keys, keys[by])
        self.ids = np.concatenate(ids)
        self.keys = np.insert(self.keys, place, keys[by])
        self.at = np.insert(self.at, place, np.concatenate(at)[by])
        self.counts = np.insert(self.counts, place, np.concatenate(counts)[by])

    def _slots(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The remembered place of every piece, and each text's first piece."""
        whole = np.zeros(len(offsets) - 1, bool)
        raw = buf.tobytes()
        for a in self.added:
            i = raw.find(a.encode())
            while i >= 0:
                whole[np.searchsorted(offsets, i, side="right") - 1] = True
                i = raw.find(a.encode(), i + 1)
        starts = piece_starts(buf, offsets, whole)
        keys, index, back = np.unique(span_hashes(buf, starts, self.codes), return_index=True, return_inverse=True)
        if len(self.keys) > self.max_pieces:
            self._forget()
        spot = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = spot < len(self.keys)
        known[inside] = self.keys[spot[inside]] == keys[inside]
        if not known.all():
            ends = np.append(starts[1:], len(buf))
            new = index[~known]
            self._learn(keys[~known], starts[new], ends[new], buf)
            spot = np.searchsorted(self.keys, keys)
        return spot[back], np.searchsorted(starts, offsets)

    def token_counts(self, buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text: pieces times their tokens, without ids."""
        slots, first = self._slots(buf, offsets)
        return np.diff(np.concatenate([[0], np.cumsum(self.counts[slots])])[first])

    def token_ids(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start."""
        slots, first = self._slots(buf, offsets)
        counts = self.counts[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        take = np.repeat(self.at[slots] - ends[:-1], counts) + np.arange(ends[-1])
        return self.ids[take], ends[first]


@functools.lru_cache(maxsize=2)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for each tokenizer and Python worker, so that later tasks know its pieces."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text; a few MB, sent to the tasks with their function."""
    with open(path, encoding="utf-8") as f:
        return f.read()
