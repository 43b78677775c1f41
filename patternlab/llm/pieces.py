"""Encode text into vocabulary pieces by n-best segmentation, and decode it back.

All ways to cut a text into pieces form a lattice whose paths score the sum of
their pieces' log-probabilities. No piece holds a blank after another
character, so the lattice of a text is a chain of the lattices of its words.

Every distinct word of a slice of texts gets its best scores from the start
(forward Viterbi) and to the end, for all words at once. The two give each
word's loss when its best path is left for the second best. An n-best
segmentation of a text can only leave the best paths of the n - 1 words with
the smallest loss; those words get their own n-best lists by A* search from
the word's end backwards, in which the forward scores are exact estimates of
what remains, and the lists are merged.

Characters without a piece, and a literal blank sign, are written as byte
pieces. Decoding gives back every text exactly. A null text encodes like an
empty one, as no pieces with score 0.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab.llm.arrays import blank_words, gather_ranges, map_texts

BLANK = "▁"
N_BEST = 8
#: Log-probability of each byte written for want of a piece, below that of any piece.
BYTE_SCORE = -20.0
_COMMON = 160
_KNOWN_WORDS = 400_000
_KNOWN_LISTS = 40_000
_LITERAL_BLANK = 0x110000


class Vocabulary:
    """Pieces of a SentencePiece model as a trie in hashed arrays.

    A BPE model stores merge ranks instead of probabilities; by Zipf's law the
    piece of rank r gets a probability in proportion to 1 / (r + 2).
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.text = [sp.id_to_piece(i) for i in ids]
        self.byte_id = np.zeros(256, np.int32)
        self.bytes: list[bytes] = []
        plain = []
        for i in ids:
            if sp.is_byte(i):
                self.byte_id[int(self.text[i][3:5], 16)] = i
                self.bytes.append(bytes([int(self.text[i][3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.bytes.append(b"")
            else:
                plain.append(i)
                self.bytes.append(self.text[i].replace(BLANK, " ").encode())
                if BLANK in self.text[i].lstrip(BLANK):
                    raise ValueError("pieces of this vocabulary reach across words")
        scores = np.array([sp.get_score(i) for i in ids])
        ranks = sorted(plain, key=lambda i: -scores[i])
        if all(scores[i] == int(scores[i]) for i in plain):
            weights = 1 / (np.arange(len(ranks)) + 2.0)
            scores[ranks] = np.log(weights / weights.sum())
        self.longest = max(len(self.text[i]) for i in plain)

        edges: dict[tuple[int, int], int] = {}
        piece = [-1]
        for i in plain:
            node = 0
            for c in self.text[i]:
                step = (node, ord(c))
                if step not in edges:
                    edges[step] = len(piece)
                    piece.append(-1)
                node = edges[step]
            piece[node] = i
        self.piece = np.array(piece, np.int32)
        self.score = np.where(self.piece >= 0, scores[self.piece], -np.inf).astype(np.float32)
        common = Counter(sign for _, sign in edges).most_common(_COMMON - 1)
        self.place = np.zeros(_LITERAL_BLANK + 2, np.uint8)  # of common signs among a node's steps; 0: another sign
        self.place[[sign for sign, _ in common]] = np.arange(1, len(common) + 1)
        self.steps = np.zeros((len(piece), _COMMON), np.int32)
        other = []
        for (node, sign), target in edges.items():
            if self.place[sign]:
                self.steps[node, self.place[sign]] = target
            else:
                other.append(((node << 21) | sign, target))
        self.other = np.array(sorted(other) or [(-1, 0)], np.int64)
        lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.byte_length, self.byte_start = lengths, np.cumsum(lengths) - lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes), np.uint8)

    def follow(self, nodes: np.ndarray, signs: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The node below each node by its sign; 0 where there is none. ``place``: of the signs; 0 also for none."""
        out = self.steps.ravel()[nodes * _COMMON + place]
        rare = np.flatnonzero((place == 0) & (signs >= 0))
        if len(rare):
            keys = (nodes[rare].astype(np.int64) << 21) | signs[rare]
            at = np.minimum(np.searchsorted(self.other[:, 0], keys), len(self.other) - 1)
            out[rare] = np.where(self.other[at, 0] == keys, self.other[at, 1], 0)
        return out


@lru_cache(2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _byte_counts(signs: np.ndarray) -> np.ndarray:
    signs = np.where(signs == _LITERAL_BLANK, ord(BLANK), signs)
    return 1 + (signs >= 0x80) + (signs >= 0x800) + (signs >= 0x10000)


class Words:
    """Best paths through the lattices of many distinct words of similar length.

    Arrays have a row for each place in a word and a column for each word.
    """

    def __init__(self, vocab: Vocabulary, signs: np.ndarray):
        """``signs``: code points, each column filled up with -1."""
        self.vocab, self.signs = vocab, signs
        width, n = signs.shape
        self.length = (signs >= 0).sum(axis=0)
        self.node: list[np.ndarray] = []  # by piece length - 1, then start and word
        self.score: list[np.ndarray] = []
        flat = np.concatenate((signs.ravel(), np.full(n * vocab.longest, -1, signs.dtype)))
        place = vocab.place[flat]
        at = np.flatnonzero(signs.ravel() >= 0)
        nodes = np.zeros(len(at), np.int32)
        while len(at) or not self.node:
            ahead = at + len(self.node) * n
            nodes = vocab.follow(nodes, flat[ahead], place[ahead])
            alive = np.flatnonzero(nodes)
            at, nodes = at[alive], nodes[alive]
            own, score = np.zeros(width * n, np.int32), np.full(width * n, -np.inf, np.float32)
            own[at], score[at] = nodes, vocab.score[nodes]
            self.node.append(own.reshape(width, n))
            self.score.append(score.reshape(width, n))
        lone = (signs >= 0) & ~np.isfinite(self.score[0])
        self.score[0][lone] = BYTE_SCORE * _byte_counts(signs[lone])

        self.best = np.full((width + 1, n), -np.inf)
        self.best[0] = 0
        self.step = np.zeros((width + 1, n), np.int8)
        for j in range(1, width + 1):
            for k in range(min(j, len(self.score))):
                way = self.best[j - k - 1] + self.score[k][j - k - 1]
                np.putmask(self.step[j], way > self.best[j], k + 1)
                np.maximum(self.best[j], way, out=self.best[j])
        self.total = self.best[self.length, np.arange(n)]

        path = []
        words, at = np.arange(n), self.length
        while len(words):
            size = self.step[at, words]
            at = at - size
            path.append((words, at, size - 1))
            words, at = words[at > 0], at[at > 0]
        self.path = [np.concatenate(x) for x in zip(*path)]  # word, start and length - 1 of the pieces of best paths

    def losses(self) -> np.ndarray:
        """What each word's second-best path scores less than its best; infinite if there is one path."""
        width, n = self.signs.shape
        after = np.full((width + 1, n), -np.inf)
        after[self.length, np.arange(n)] = 0
        second = np.full(n, -np.inf)
        words, starts, sizes = self.path
        on_best = np.zeros((len(self.score), width, n), bool)
        on_best[sizes, starts, words] = True
        for i in range(width - 1, -1, -1):
            for k in range(min(len(self.score), width - i)):
                way = self.score[k][i] + after[i + k + 1]
                np.maximum(after[i], way, out=after[i])
                way += self.best[i]
                way[on_best[k, i]] = -np.inf
                np.maximum(second, way, out=second)
        return np.maximum(self.total - second, 0.0)

    def ids(self, word: int, start: int, size: int) -> list[int]:
        node = self.node[size - 1][start, word]
        if node and self.vocab.piece[node] >= 0:
            return [int(self.vocab.piece[node])]
        sign = int(self.signs[start, word])
        return self.vocab.byte_id[list((BLANK if sign == _LITERAL_BLANK else chr(sign)).encode())].tolist()

    def n_best(self, word: int, n: int) -> list[tuple[float, list[int]]]:
        """The word's ``n`` best paths as (score, ids), by A* from its end to its start."""
        order, end = count(), int(self.length[word])
        ahead = self.best[: end + 1, word].tolist()
        score = [s[:end, word].tolist() for s in self.score]
        agenda = [(-ahead[end], next(order), end, 0.0, None)]
        seen = [0] * (end + 1)  # none of the n best passes a place that n better ones have passed
        found = []
        while agenda and len(found) < n:
            _, _, at, done, path = heapq.heappop(agenda)
            if at == 0:
                ids = []
                while path:
                    start, size, path = path
                    ids += self.ids(word, start, size)
                found.append((done, ids))
                continue
            seen[at] += 1
            if seen[at] > n:
                continue
            for k in range(min(at, len(score))):
                start = at - k - 1
                total = done + score[k][start]
                if total > -np.inf:
                    heapq.heappush(agenda, (-(total + ahead[start]), next(order), start, total, (start, k + 1, path)))
        return found


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of words of similar length, few enough for one set of arrays."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        least = lengths[order[start]]
        stop = int(np.searchsorted(lengths[order], max(least * 1.3, least + 1), side="right"))
        stop = min(stop, start + max(1, 200_000 // int(lengths[order[stop - 1]] + 1)))
        yield order[start:stop]
        start = stop


class Encoder:
    """Encodes slices of texts for one task, keeping what it learned about words up to a number of them."""

    def __init__(self, model: bytes, n: int):
        self.vocab, self.n = vocabulary(model), n
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.total, self.loss = np.zeros(0), np.zeros(0)
        self.flat = np.zeros(0, np.int32)
        self.lists: dict[str, list[tuple[float, list[int]]]] = {}

    def _learn(self, words: list[str]) -> None:
        """Add the best paths and losses of new words."""
        first, made, parts = len(self.place), len(self.flat), [self.flat]
        self.place.update(zip(words, range(first, first + len(words))))
        start, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        total, loss = np.zeros(len(words)), np.full(len(words), np.inf)
        for rows in _by_length(words):
            group = self._lattices([words[r] for r in rows])
            ids, sizes = self._best_ids(group)
            start[rows], length[rows], total[rows] = made + np.cumsum(sizes) - sizes, sizes, group.total
            if self.n > 1:
                loss[rows] = group.losses()
            parts.append(ids)
            made += len(ids)
        self.flat = np.concatenate(parts)
        for name, own in (("start", start), ("length", length), ("total", total), ("loss", loss)):
            setattr(self, name, np.concatenate((getattr(self, name), own)))

    def __call__(self, texts: list[str]) -> pa.StructArray:
        """The pieces of each text; one that repeats the text before it is not encoded again."""
        new = np.array([not k or texts[k] != texts[k - 1] for k in range(len(texts))])
        return self._encoded([texts[k] for k in np.flatnonzero(new)]).take(pa.array(np.cumsum(new) - 1))

    def _encoded(self, texts: list[str]) -> pa.StructArray:
        split = [blank_words(t) for t in texts]
        if len(self.place) > _KNOWN_WORDS:
            self._forget()
        if len(self.lists) > _KNOWN_LISTS:
            self.lists.clear()
        self._learn(list(set().union(*split).difference(self.place)))
        at = [np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)) for words in split]
        near = [self._nearest(a) for a in at]
        self._list({words[k] for words, ks in zip(split, near) for k in ks})
        rows = []
        for words, a, ks in zip(split, at, near):
            sizes = self.length[a]
            ends = np.cumsum(sizes)
            stretches = [(int(ends[k] - sizes[k]), int(sizes[k]), self.lists[words[k]]) for k in ks]
            rows.append((self.flat[gather_ranges(self.start[a], sizes)], self._merge(float(self.total[a].sum()), stretches)))
        return _as_arrow(rows)

    def _nearest(self, at: np.ndarray) -> list[int]:
        """Where in a text the n - 1 words stand that lose least by leaving their best path."""
        loss = self.loss[at]
        near = np.argpartition(loss, self.n - 1)[: self.n - 1] if len(at) >= self.n else np.arange(len(at))
        return sorted(near[np.isfinite(loss[near])].tolist())

    def _list(self, words: set[str]) -> None:
        """Add the n-best lists of words: what each path loses, and its ids."""
        new = list(words.difference(self.lists))
        for rows in _by_length(new):
            group = self._lattices([new[r] for r in rows])
            for column, r in enumerate(rows):
                paths = group.n_best(column, self.n)
                self.lists[new[r]] = [(score - paths[0][0], ids) for score, ids in paths]

    def _lattices(self, words: list[str]) -> Words:
        """The lattices of words, each with the blank before it."""
        words = [" " + w for w in words]
        width, lengths = max(map(len, words)), np.fromiter(map(len, words), np.int64, len(words))
        signs = np.full((len(words), width), -1, np.int64)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        flat = np.where(flat == ord(BLANK), _LITERAL_BLANK, np.where(flat == ord(" "), ord(BLANK), flat))
        signs[np.arange(width) < lengths[:, None]] = flat
        return Words(self.vocab, np.ascontiguousarray(signs.T))

    @staticmethod
    def _best_ids(group: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best paths one after another, and how many each word has."""
        words, starts, sizes = group.path
        order = np.argsort(words * len(group.signs) + starts)
        words, starts, sizes = words[order], starts[order], sizes[order]
        nodes = np.stack(group.node)[sizes, starts, words]
        ids, n = np.where(nodes > 0, group.vocab.piece[nodes], -1), len(group.length)
        signs = group.signs[starts, words]
        single = (ids < 0) & (signs < 0x80)
        ids[single] = group.vocab.byte_id[signs[single]]
        if (ids >= 0).all():
            return ids, np.bincount(words, minlength=n)
        spelled = [[i] if i >= 0 else group.ids(w, a, 1) for i, w, a in zip(ids.tolist(), words, starts)]
        counts = np.fromiter(map(len, spelled), np.int64, len(spelled))
        return np.fromiter((i for own in spelled for i in own), np.int32), np.bincount(words, counts, n).astype(np.int64)

    def _merge(self, total: float, near: list[tuple[int, int, list]]) -> list[tuple[float, tuple]]:
        """Score and edits of the best ids for each of the n best segmentations."""
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for at, drop, paths in near:
            ways = heapq.nlargest(self.n, [
                (loss + more, edits + ((at, drop, ids),) if k else edits)
                for loss, edits in ways for k, (more, ids) in enumerate(paths)
            ], key=lambda way: way[0])
        return [(total + loss, edits) for loss, edits in ways]


_EDITS = pa.list_(pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))]))
_RESULT = pa.struct([("ids", pa.list_(pa.int32())), ("n_best", pa.list_(pa.struct([("score", pa.float64()), ("edits", _EDITS)])))])
_RESULT_SQL = "struct<ids:array<int>,n_best:array<struct<score:double,edits:array<struct<at:int,drop:int,ids:array<int>>>>>>"


def _as_arrow(rows: list[tuple[np.ndarray, list]]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(ids) for ids, _ in rows]))).astype(np.int32)
    ids = pa.ListArray.from_arrays(ends, np.concatenate([ids for ids, _ in rows]).astype(np.int32))
    others = [[{"score": s, "edits": [{"at": a, "drop": d, "ids": i} for a, d, i in edits]} for s, edits in ways] for _, ways in rows]
    return pa.StructArray.from_arrays([ids, pa.array(others, _RESULT.field(1).type)], ["ids", "n_best"])


def encode(text: Column, model: bytes, n: int = N_BEST, checked: bool = False) -> Column:
    """A struct of the best ``ids`` and the ``n_best`` segmentations, each as score and edits of those ids.

    ``checked`` adds ``round_trip``, whether the ids decode to the text.
    """
    made: list[Encoder] = []
    kind = pa.struct([*_RESULT, *[pa.field("round_trip", pa.bool_())] * checked])

    def encoded(texts: list[str]) -> pa.StructArray:
        pieces = made[0](texts)
        if not checked:
            return pieces
        same = [spell(made[0].vocab, ids.values.to_numpy()) == t for ids, t in zip(pieces.field("ids"), texts)]
        return pa.StructArray.from_arrays([*pieces.flatten(), pa.array(same, pa.bool_())], [f.name for f in kind])

    @F.arrow_udf(_RESULT_SQL[:-1] + ",round_trip:boolean>" * checked + ">" * (not checked))
    def encode_batch(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(model, n))
        return map_texts(texts, encoded, kind)

    return encode_batch(text)


def spell(vocab: Vocabulary, ids: np.ndarray) -> str:
    """The text of pieces, without the blank that encoding put before it."""
    return vocab.all_bytes[gather_ranges(vocab.byte_start[ids], vocab.byte_length[ids])].tobytes().decode("utf-8", "replace")[1:]


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of ids; null for null."""
    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        vocab = vocabulary(model)
        return pa.array([spell(vocab, own.values.to_numpy()) if own.is_valid else None for own in lists], pa.string())

    return decoded(ids)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", n: int = N_BEST, out: str = "pieces") -> DataFrame:
    """``docs`` with a column ``out`` holding each text's pieces; a column of that name is replaced."""
    with open(model_path, "rb") as f:
        model = f.read()
    return docs.withColumn(out, encode(F.col(text), model, n))


def checked_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", n: int = N_BEST) -> DataFrame:
    """``key, ids, n_best, round_trip``: each text's pieces, and whether decoding gives the text back."""
    with open(model_path, "rb") as f:
        model = f.read()
    return docs.select(key, encode(F.col(text), model, n, checked=True).alias("_pieces")).select(key, "_pieces.*")
