"""The segmentation of a byte-pair vocabulary, found in one pass over each word.

Such a vocabulary starts from characters and keeps merging the neighbours whose
merged piece ranks first, the leftmost of equals. The result for a prefix of a
word is a prefix of the result, and a row of pieces is the result exactly if each
two neighbours are. So at every position one piece is right: the one
that stays apart from the last piece of the prefix before it.
"""

from __future__ import annotations

import numpy as np

from orderflow.llm.pieces import WORD_START, PieceVocabulary

NEVER = np.inf


def merge(symbols: list[str], scores: dict[str, float]) -> list[list[str]]:
    """All states of merging ``symbols``, from first to last."""
    states = [symbols]
    while True:
        pairs = [(-scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores]
        if not pairs:
            return states
        i = min(pairs)[1]
        symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        states.append(symbols)


class MergeVocabulary(PieceVocabulary):
    """Pieces whose scores are negative merge ranks.

    ``mark_runs`` gives the ids of pieces that are runs of spaces, by length;
    they are merged after all others.
    """

    def __init__(self, pieces: list[bytes], ids: list[int], scores: list[float], byte_ids: list[int],
                 mark_runs: dict[int, int] | None = None):
        texts = [piece.decode() for piece in pieces]
        rank_of = dict(zip(texts, scores))
        number = {text: i for i, text in enumerate(texts, 1)}
        parts = [(0, 0)] * len(texts)
        reached = [True] * len(texts)
        for i, text in enumerate(texts):
            if len(text) > 1:
                states = merge(list(text), rank_of)
                reached[i] = len(states[-1]) == 1
                if reached[i]:
                    parts[i] = tuple(number[part] for part in states[-2])
        super().__init__(pieces, ids, scores, byte_ids)
        self.mark_runs = mark_runs or {}
        self.reached = np.array([False, *reached])
        self.left, self.right = np.array([(0, 0), *parts], dtype=np.int64).T.copy()
        # When a piece is merged; characters are there from the start.
        self.merged_at = np.where(self.left > 0, -self.scores, -NEVER)
        if (self.merged_at[self.left] > self.merged_at)[self.left > 0].any() or (
                self.merged_at[self.right] > self.merged_at)[self.left > 0].any():
            raise ValueError("a piece ranks before its parts")
        pairs = {number[text[:k]] * len(self.ids) + number[text[k:]]: -rank_of[text]
                 for text in texts for k in range(1, len(text)) if text[:k] in number and text[k:] in number}
        self.pair_keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.pair_ranks = np.array([*(pairs[key] for key in sorted(pairs)), NEVER])

    @classmethod
    def load(cls, path: str) -> MergeVocabulary:
        """Read a SentencePiece model file of type BPE with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = PieceVocabulary.load(path)
        runs = {len(piece): i for i in range(model.get_piece_size())
                if len(piece := model.id_to_piece(i)) > 1 and not piece.strip(WORD_START)}
        merged = [score for piece, score in zip(plain.pieces, plain.scores[1:]) if len(piece.decode()) > 1]
        if runs and max(map(model.get_score, runs.values())) >= min(merged, default=NEVER):
            raise ValueError("runs of spaces are not merged last")
        return cls(plain.pieces, plain.ids[1:].tolist(), plain.scores[1:].tolist(), plain.byte_ids.tolist(), runs)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the characters of two pieces gives just these two.

        Goes back in time from the two pieces, undoing the later merge each
        time: they are apart unless two parts that met would have merged first.
        """
        result = np.ones(len(a), dtype=bool)
        at, limit = np.arange(len(a)), np.full(len(a), NEVER)
        a, b = a.astype(np.int64), b.astype(np.int64)
        while at.size:
            key = a * len(self.ids) + b
            place = np.searchsorted(self.pair_keys, key)
            meets = (self.pair_keys[place] == key) & (self.pair_ranks[place] < limit)
            result[at[meets]] = False
            first, second = self.merged_at[a], self.merged_at[b]
            undo_a = first > second
            # Of equal merges the left one comes first.
            limit = np.where(undo_a, first, second + 0.5)
            more = ~meets & (undo_a | (second > -NEVER))
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            at, limit = at[more], limit[more]
        return result

    def _last_pieces(self, size: np.ndarray, table: np.ndarray) -> np.ndarray:
        shorter = self.automaton[2]
        back = np.zeros((len(table) + 1, len(size)), dtype=np.int32)
        for i, at, piece, char in self._steps(size, table):
            ends = np.flatnonzero(char)
            back[i + 1, at[ends]] = -char[ends]
            while (live := np.flatnonzero(piece)).size:
                at, piece = at[live], piece[live]
                before = back[i + 1 - self.lengths[piece], at]
                fits = self.reached[piece]
                joint = np.flatnonzero(fits & (before > 0))
                fits[joint] = self.apart(before[joint], piece[joint])
                back[i + 1, at[fits]] = piece[fits]
                at, piece = at[~fits], shorter[piece[~fits]]
        return back

    def _last_pieces_long(self, word: bytes) -> list[int]:
        move, longest, shorter = self.automaton
        known: dict[tuple[int, int], bool] = {}
        back, state, begun = [0], 0, 0
        for i, byte in enumerate(word):
            state = move.item(state, byte)
            if byte & 0xC0 != 0x80:
                begun = i
            choice, piece = begun - i - 1, longest.item(state)
            while piece:
                pair = back[i + 1 - len(self.pieces[piece - 1])], piece
                if pair not in known:
                    known[pair] = bool(self.reached[piece]) and (
                        pair[0] <= 0 or bool(self.apart(np.array(pair[:1]), np.array(pair[1:]))[0]))
                if known[pair]:
                    choice = piece
                    break
                piece = shorter.item(piece)
            back.append(choice)
        return back

    def run_ids(self, length: int) -> list[int]:
        """The ids of so many lone spaces in a row."""
        single = int(self.ids[1 + self.pieces.index(b" ")])
        ids = {1: single} | self.mark_runs
        # Runs grow from the left, so whole longest pieces come first.
        whole, rest = divmod(length, max(ids))
        parts = merge([" "] * rest, {" " * n: 0.0 for n in ids})[-1] if rest else []
        return [ids[max(ids)]] * whole + [ids[len(part)] for part in parts]

    def join_runs(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge lone spaces that follow each other in a text.

        Text ``i`` has ``ids[ends[i]:ends[i + 1]]``, before and after.
        """
        if b" " not in self.pieces or not self.mark_runs:
            return ids, ends
        lone = ids == self.ids[1 + self.pieces.index(b" ")]
        opens = lone.copy()
        edge = np.zeros(len(ids) + 1, dtype=bool)
        edge[ends] = True
        opens[1:] &= ~lone[:-1] | edge[1:-1]
        first = np.flatnonzero(opens)
        lengths = np.diff(np.append(np.cumsum(lone)[first] - 1, lone.sum()))
        kept, new = np.ones(len(ids), dtype=bool), ids.copy()
        for length in np.unique(lengths[lengths > 1]).tolist():
            run = np.array(self.run_ids(length), dtype=ids.dtype)
            starts = first[lengths == length][:, None]
            new[starts + np.arange(len(run))] = run
            kept[starts + np.arange(len(run), length)] = False
        return new[kept], np.concatenate([[0], np.cumsum(kept)])[ends]
