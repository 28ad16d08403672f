"""Pieces of a public subword vocabulary, found in many words at once.

An Aho-Corasick automaton over the pieces reads each word once. At every
position its output links name all pieces that end there, longest first, and
each of them relaxes (Viterbi) or adds to (forward) the value of the position
where the piece starts. Words of similar length advance together, one array
operation per step for all of them.

In a word, a leading space stands for the vocabulary's word-start mark. Pieces
with a mark elsewhere span words and are left out. A character that no piece
covers is written as its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

WORD_START = "▁"
# Score and probability of a character written as bytes: below any use of pieces.
BYTES_SCORE = -1e6
BYTES_PROBABILITY = 1e-9
# Cells of the position-by-word tables kept at a time.
TABLE_CELLS = 2_000_000
# Bytes from which a word is segmented on its own.
LONG_WORD = 1000
# Positions between rescalings of the forward sums.
RESCALE_EVERY = 24


class PieceVocabulary:
    """Pieces with their ids and scores; the automaton is built at first use."""

    def __init__(self, pieces: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int]):
        self.pieces = pieces
        self.ids = np.array([-1, *ids], dtype=np.int32)  # piece 0 is none
        self.scores = np.array([0.0, *scores])
        self.lengths = np.array([0, *map(len, pieces)], dtype=np.int64)
        self.byte_ids = np.array(byte_ids, dtype=np.int32)

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                       or WORD_START in model.id_to_piece(i)[1:])]
        return cls([model.id_to_piece(i).replace(WORD_START, " ").encode() for i in ids], ids,
                   [model.get_score(i) for i in ids],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @cached_property
    def automaton(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(next_state[state, byte], longest[state], shorter[piece])``.

        ``longest`` is the longest piece that ends in a state; ``shorter`` is
        the next one that ends at the same place. 0 is none.
        """
        prefixes = sorted({p[:k] for p in self.pieces for k in range(len(p) + 1)} | {b""}, key=len)
        number = {p: i for i, p in enumerate(prefixes)}
        depth = np.array([len(p) for p in prefixes])
        parent = np.array([number[p[:-1]] for p in prefixes])
        last = np.array([p[-1] if p else 0 for p in prefixes])
        own = np.zeros(len(prefixes), dtype=np.int32)
        own[[number[p] for p in self.pieces]] = np.arange(1, len(self.pieces) + 1)
        # By far the largest table, so its numbers are as short as they can be.
        move = np.zeros((len(prefixes), 256), dtype=np.min_scalar_type(len(prefixes)))
        fail = np.zeros(len(prefixes), dtype=np.int32)
        longest = own.copy()
        for d in range(1, depth.max(initial=0) + 1):
            at = np.flatnonzero(depth == d)
            # A parent's row still holds the moves of its own failure state here.
            fail[at] = move[parent[at], last[at]]
            move[parent[at], last[at]] = at
            if d == 1:
                fail[at] = 0
            longest[at] = np.where(own[at] > 0, own[at], longest[fail[at]])
            move[at] = move[fail[at]]
        shorter = np.zeros(len(self.pieces) + 1, dtype=np.int32)
        ends = np.flatnonzero(own)
        shorter[own[ends]] = longest[fail[ends]]
        return move, longest, shorter

    def _groups(self, words: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length: their places, ascending lengths, and bytes by position."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(lengths, kind="stable")
        start = int(np.searchsorted(lengths[order], 1))
        while start < len(order):
            longest = max(8, 2 * int(lengths[order[start]]))
            stop = int(np.searchsorted(lengths[order], longest, side="right"))
            stop = min(stop, start + max(1, TABLE_CELLS // (width * (longest + 1))))
            places = order[start:stop]
            size = lengths[places]
            table = np.zeros((len(places), int(size[-1])), dtype=np.uint8)
            table[np.arange(table.shape[1]) < size[:, None]] = np.frombuffer(
                b"".join([words[i] for i in places.tolist()]), dtype=np.uint8)
            yield places, size, np.ascontiguousarray(table.T)
            start = stop

    def _steps(self, size: np.ndarray, table: np.ndarray):
        """Walk the automaton: per position the words still running, the longest
        piece ending there, and the length of the character ending there (or 0)."""
        move, longest, _ = self.automaton
        state = np.zeros(len(size), dtype=np.int32)
        begun = np.zeros(len(size), dtype=np.int64)
        starts = (table & 0xC0) != 0x80
        for i in range(len(table)):
            first = int(np.searchsorted(size, i, side="right"))
            state[first:] = move[state[first:], table[i, first:]]
            begun[first:][starts[i, first:]] = i
            ends = size[first:] == i + 1
            if i + 1 < len(table):
                ends |= starts[i + 1, first:]
            yield i, np.arange(first, len(size)), longest[state[first:]], np.where(ends, i + 1 - begun[first:], 0)

    def _last_pieces(self, size: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The last piece of each word's segmentation up to each position.

        A negative number stands for a character of so many bytes.
        """
        shorter = self.automaton[2]
        best = np.full((len(table) + 1, len(size)), -np.inf)
        back = np.zeros((len(table) + 1, len(size)), dtype=np.int32)
        best[0] = 0
        for i, at, piece, char in self._steps(size, table):
            ends = np.flatnonzero(char)
            best[i + 1, at[ends]] = best[i + 1 - char[ends], at[ends]] + BYTES_SCORE
            back[i + 1, at[ends]] = -char[ends]
            while (live := np.flatnonzero(piece)).size:
                at, piece = at[live], piece[live]
                score = best[i + 1 - self.lengths[piece], at] + self.scores[piece]
                better = score > best[i + 1, at]
                best[i + 1, at[better]] = score[better]
                back[i + 1, at[better]] = piece[better]
                piece = shorter[piece]
        return back

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best-scoring segmentation of each word.

        Returns all ids one word after another, and where each word's start
        (one more entry than words). Of equal scores the longest last piece wins.
        """
        owner, turn, token = [], [], []
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                ids = self._encode_long(word)
                owner.append(np.full(len(ids), i))
                turn.append(-np.arange(len(ids)))
                token.append(ids)
        short = [word if len(word) <= LONG_WORD else b"" for word in words]
        for places, size, table in self._groups(short, 2):
            back = self._last_pieces(size, table)
            at, end, step = np.arange(len(size)), size.copy(), 0
            while at.size:
                piece = back[end, at]
                known = piece > 0
                owner.append(places[at[known]])
                token.append(self.ids[piece[known]])
                turn.append(np.full(int(known.sum()), step))
                step += 1
                for k in range(1, 5):  # a character has up to four bytes
                    spelt = -piece >= k
                    if spelt.any():
                        owner.append(places[at[spelt]])
                        token.append(self.byte_ids[table[end[spelt] - k, at[spelt]]])
                        turn.append(np.full(int(spelt.sum()), step))
                        step += 1
                end = end - np.where(known, self.lengths[piece], -piece)
                at, end = at[end > 0], end[end > 0]
        if not owner:
            return np.zeros(0, dtype=np.int32), np.zeros(len(words) + 1, dtype=np.int64)
        owners, tokens = np.concatenate(owner), np.concatenate(token)
        order = np.lexsort((-np.concatenate(turn), owners))
        counts = np.bincount(owners, minlength=len(words))
        return tokens[order], np.concatenate([[0], np.cumsum(counts)])

    def _last_pieces_long(self, word: bytes) -> list[int]:
        """What ``_last_pieces`` describes, for one word."""
        move, longest, shorter = self.automaton
        shorter, lengths, scores = shorter.tolist(), self.lengths.tolist(), self.scores.tolist()
        best, back, state, begun = [0.0], [0], 0, 0
        for i, byte in enumerate(word):
            state = move.item(state, byte)
            if byte & 0xC0 != 0x80:
                begun = i
            whole = i + 1 == len(word) or word[i + 1] & 0xC0 != 0x80
            top, choice = (best[begun] + BYTES_SCORE, begun - i - 1) if whole else (-np.inf, 0)
            piece = longest.item(state)
            while piece:
                score = best[i + 1 - lengths[piece]] + scores[piece]
                if score > top:
                    top, choice = score, piece
                piece = shorter[piece]
            best.append(top)
            back.append(choice)
        return back

    def _encode_long(self, word: bytes) -> np.ndarray:
        """The segmentation that ``encode`` describes, for one word."""
        back, lengths = self._last_pieces_long(word), self.lengths
        ids, end = [], len(word)
        while end:
            piece = back[end]
            start = end - (int(lengths[piece]) if piece > 0 else -piece)
            ids += [self.ids[piece]] if piece > 0 else self.byte_ids[list(word[start:end][::-1])].tolist()
            end = start
        return np.array(ids[::-1], dtype=np.int32)

    def log_likelihoods(self, words: list[bytes], probabilities: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability under several unigram models.

        ``probabilities[piece, model]`` has a first row for "no piece". The
        probability of a word is the sum over all its segmentations.
        """
        shorter = self.automaton[2]
        models = probabilities.shape[1]
        out = np.zeros((len(words), models))
        reach = max(4, int(self.lengths.max()))
        for places, size, table in self._groups(words, 2 * models):
            total = np.zeros((len(table) + 1, len(size), models))
            total[0] = 1
            scale = np.zeros((len(size), models))
            for i, at, piece, char in self._steps(size, table):
                ends = np.flatnonzero(char)
                total[i + 1, at[ends]] = total[i + 1 - char[ends], at[ends]] * BYTES_PROBABILITY
                while (live := np.flatnonzero(piece)).size:
                    at, piece = at[live], piece[live]
                    total[i + 1, at] += total[i + 1 - self.lengths[piece], at] * probabilities[piece]
                    piece = shorter[piece]
                if i % RESCALE_EVERY == RESCALE_EVERY - 1:
                    most = total[max(0, i - 2):i + 2].max(axis=0)
                    most[size <= i] = 1
                    total[max(0, i + 1 - reach):i + 2] /= most
                    scale += np.log(most)
            out[places] = np.log(total[size, np.arange(len(size))]) + scale
        return out
