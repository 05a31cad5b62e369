"""Sampled SentencePiece segmentations that decode to the exact text.

Every way to cut a text into pieces of the vocabulary is a path through a
lattice. A forward pass sums the weights of all paths to every position; a
backward pass then draws one path with its true probability. The draw depends
only on the row's key and the text, so reruns give the same pieces.

No piece has a space after another character, so a text falls into words
(with the spaces before them) whose lattices are independent: each distinct
word of a batch is filtered once. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from etlforge.llm.corpus import read_table

MODEL_FILE = "piece_bpe_32k.model"
# 1: pieces as probable as their rank suggests; higher: fewer odd cuts.
SHARPNESS = 1.5
# Characters segmented together; bounds a task's temporary memory.
CHUNK_CHARS = 2 << 20
_WORD = re.compile(" *[^ ]+| +")
_BASE = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as plain text with spaces; ``surfaces`` has the bytes of every id."""

    surfaces: tuple[bytes, ...]
    byte_ids: np.ndarray
    # For each length from 1: sorted hashes of the pieces' beginnings of that
    # length, and the id of the piece that ends there or -1.
    prefixes: tuple[tuple[np.ndarray, np.ndarray], ...]
    weights: np.ndarray

    @classmethod
    def load(cls, model_file: str, sharpness: float = SHARPNESS) -> Vocabulary:
        """Read a model with byte pieces. Its scores are merge ranks, so a
        piece weighs 1 / rank ** sharpness."""
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        surfaces, found = [b""] * size, {}
        byte_ids = np.full(256, -1)
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                surfaces[i] = bytes([int(name[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = name.replace("▁", " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} has a space after another character")
                surfaces[i] = text.encode()
                found[text] = i
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces")
        by_length: dict[int, dict[int, int]] = {}
        for text, i in found.items():
            code = 0
            for n, c in enumerate(text, 1):
                code = (code * int(_BASE) + ord(c)) % (1 << 64)
                known = by_length.setdefault(n, {})
                known[code] = i if n == len(text) else known.get(code, -1)
        prefixes = tuple((np.array(keys := sorted(by_length[n]), np.uint64), np.array([by_length[n][k] for k in keys], np.int32))
                         for n in sorted(by_length))
        ranks = np.maximum(2.0, 1 - np.array([model.get_score(i) for i in range(size)]))
        return cls(tuple(surfaces), byte_ids.astype(np.int32), prefixes, -sharpness * np.log(ranks))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation: without the space that encoding puts first."""
        return b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class Lattice:
    """Piece lattices of distinct words, with the chance of every piece that
    ends at a position.

    Node ``k + i`` is the place before character ``i`` of all words joined,
    where ``k`` words end before it.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        ends = np.cumsum(lengths)
        number = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        self.first = ends - lengths + np.arange(len(words))
        self.last = self.first + lengths
        start, piece, size = self._edges(codes, ends[number], vocabulary)
        start = start + number[start]
        end = start + size
        weight = np.where(piece >= 0, vocabulary.weights[piece], 0.0)
        # Places that no piece spans: every path meets there.
        places = len(codes) + len(words) + 1
        meet = np.cumsum(np.bincount(start + 1, minlength=places) - np.bincount(end, minlength=places)) <= 0
        before = np.concatenate([[0], np.maximum.accumulate(np.where(meet, np.arange(places), 0))[:-1]]).astype(np.int32)
        level = end - before[end]
        # By level, then by end, longer pieces first: draws mostly end at the first.
        order = np.argsort((level.astype(np.int64) * places + end) * 64 - size)
        self.previous, self.piece = start[order], piece[order]
        end, weight, level = end[order], weight[order], level[order]
        group = np.flatnonzero(np.diff(end, prepend=-1))
        count = np.diff(group, append=len(end))
        total = np.zeros(places)
        chance = np.ones(len(end))
        cuts = np.searchsorted(level[group], np.arange(1, (level[-1] if len(level) else 0) + 2))
        for g, h in zip(cuts[:-1], cuts[1:]):
            if g == h:
                continue
            first, own = group[g:h], count[g:h]
            a, b = first[0], first[-1] + own[-1]
            value = total[self.previous[a:b]] + weight[a:b]
            most = np.maximum.reduceat(value, first - a)
            share = np.exp(value - np.repeat(most, own))
            whole = np.add.reduceat(share, first - a)
            chance[a:b] = share / np.repeat(whole, own)
            at = end[first]
            total[at] = np.where(meet[at], 0.0, most + np.log(whole))
        # Running sums within each end; the last is 1 whatever the rounding.
        self.upto = chance
        for n in range(1, int(count.max(initial=0))):
            more = group[count > n] + n
            self.upto[more] += self.upto[more - 1]
        self.upto[group + count - 1] = 1.0
        self.edge = np.zeros(places, np.int64)
        self.edge[end[group]] = group

    def joined(self, other: Lattice) -> Lattice:
        """The words of both; those of ``other`` are numbered after the own ones."""
        both = object.__new__(Lattice)
        places, edges = len(self.edge), len(self.piece)
        for name, shift in (("first", places), ("last", places), ("previous", places), ("edge", edges), ("piece", 0), ("upto", 0)):
            new = getattr(other, name)
            setattr(both, name, np.concatenate([getattr(self, name), new + new.dtype.type(shift) if shift else new]))
        return both

    @staticmethod
    def _edges(codes: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First character, piece and length of every piece that fits. Where
        a character alone is no piece, the piece is -1 minus its code."""
        at = np.arange(len(codes), dtype=np.int32)
        code = np.zeros(len(codes), np.uint64)
        starts, pieces, sizes = [], [], []
        for n, (keys, ids) in enumerate(vocabulary.prefixes, 1):
            fits = at + n <= end[at]
            at, code = at[fits], code[fits]
            code = code * _BASE + codes[at + n - 1]
            if n == 1:  # characters are looked up by their codes
                slots = np.zeros(int(keys[-1]) + 2, np.int32)
                slots[keys.astype(np.int64)] = range(len(keys))
                slot = slots[np.minimum(code, keys[-1] + np.uint64(1)).astype(np.int64)]
            else:
                slot = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
            known = keys[slot] == code
            piece = np.where(known, ids[slot], np.int32(-1))
            if n == 1:
                piece = np.where(piece < 0, -1 - codes[at].astype(np.int32), piece)
                whole = np.ones(len(at), bool)
            else:
                whole = piece >= 0
            starts.append(at[whole])
            pieces.append(piece[whole])
            sizes.append(np.full(int(whole.sum()), n, np.int32))
            at, code = at[known], code[known]
        return np.concatenate(starts), np.concatenate(pieces), np.concatenate(sizes)

    def sample(self, word: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path for every occurrence of a word, backwards from its end.
        Returns the pieces in order and their number for each occurrence."""
        node, first = self.last[word].copy(), self.first[word]
        active = np.arange(len(word))
        steps, count = [], np.zeros(len(word), np.int64)
        while len(active):
            draw = _uniform(seed[active] + (node[active] - first[active]).astype(np.uint64))
            edge = self.edge[node[active]]
            beyond = np.flatnonzero(self.upto[edge] <= draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[self.upto[edge[beyond]] <= draw[beyond]]
            steps.append((active, self.piece[edge]))
            count[active] += 1
            node[active] = self.previous[edge]
            active = active[node[active] > first[active]]
        pieces = np.empty(int(count.sum()), np.int64)
        last = np.cumsum(count) - 1
        for step, (active, piece) in enumerate(steps):
            pieces[last[active] - step] = piece
        return pieces, count


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that look random, one for each 64-bit state."""
    x = state * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _with_bytes(pieces: np.ndarray, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each character without a piece by its bytes' pieces; also how
    many pieces each became."""
    code = np.where(pieces < 0, -1 - pieces, 0)
    size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
    if not (pieces < 0).any():
        return pieces, size
    whole, long, code = np.repeat(pieces, size), np.repeat(size, size), np.repeat(code, size)
    nth = np.arange(len(whole)) - np.repeat(np.cumsum(size) - size, size)
    bits = code >> (6 * (long - 1 - nth))
    lead = np.where(long == 1, bits, ((0xF00 >> long) & 0xFF) | bits)
    byte = np.where(nth == 0, lead, 0x80 | (bits & 0x3F))
    return np.where(whole < 0, byte_ids[byte], whole), size


def segment(texts: list[str], seeds: np.ndarray, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The sampled piece ids of every text; none for an empty one. The lattices of the
    first chunk's words are kept for those that follow, as many words come again."""
    at, known, common = 0, {}, None
    while at < len(texts):
        until, size = at, 0
        while until < len(texts) and (until == at or size + len(texts[until]) <= CHUNK_CHARS):
            size += len(texts[until])
            until += 1
        words, counts = [], []
        for text in texts[at:until]:
            own = _WORD.findall(" " + text) if text else []
            words += own
            counts.append(len(own))
        if words:
            new = [w for w in dict.fromkeys(words) if w not in known]
            index = known | {w: i for i, w in enumerate(new, len(known))}
            lattice = Lattice(new, vocabulary)
            if common is None:
                known, common = index, lattice
            else:
                lattice = common.joined(lattice)
            word = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
            del words
            length = np.fromiter(map(len, index), np.int64, len(index))[word]
            # The state of a draw: the row's seed and the place in its text.
            offset = np.cumsum(length) - length
            texts_first = np.cumsum(counts) - counts
            row = np.repeat(np.arange(len(counts)), counts)
            offset -= offset[np.minimum(texts_first, len(offset) - 1)][row]
            pieces, number = lattice.sample(word, seeds[at:until][row] + offset.astype(np.uint64))
            pieces, size = _with_bytes(pieces, vocabulary.byte_ids)
            upto = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(number)])]
            bounds = upto[np.concatenate([[0], np.cumsum(counts)])]
            pieces = pieces.astype(np.int32)
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield pieces[a:b]
        else:
            yield from (np.zeros(0, np.int32) for _ in counts)
        at = until


def encode(text: Column, key: Column, vocabulary: Vocabulary) -> Column:
    """A struct of ``pieces`` (ids) and ``lossless`` (they decode to the text).

    ``key`` seeds the draw: equal keys and texts get equal pieces. An empty
    text has no pieces; a null text gives nulls.
    """

    @F.arrow_udf("pieces array<int>, lossless boolean")
    def sampled(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        found = list(segment([t or "" for t in rows], seeds.to_numpy(zero_copy_only=False).view(np.uint64), vocabulary))
        same = pa.array([None if t is None else vocabulary.decode(p) == t for t, p in zip(rows, found)], pa.bool_())
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in found])]).astype(np.int32)
        null = np.fromiter((t is None for t in rows), bool, len(rows))
        pieces = pa.ListArray.from_arrays(bounds, np.concatenate([*found, np.zeros(0, np.int32)]), mask=pa.array(null))
        return pa.StructArray.from_arrays([pieces, same], ["pieces", "lossless"])

    return sampled.asNondeterministic()(text, F.xxhash64(key))


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text of piece ids; null for null."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array([None if r is None else vocabulary.decode(np.array(r, np.int64)) for r in rows.to_pylist()], pa.string())

    return texts(pieces)


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     also: Sequence[str] = ()) -> DataFrame:
    """Rows (id, columns ``also``, ``pieces``, ``n_pieces``, ``lossless``) for all documents."""
    vocabulary = Vocabulary.load(model_file or model_path())
    coded = docs.select(id_col, *also, encode(F.col(text_col), F.col(id_col), vocabulary).alias("coded"))
    return coded.select(id_col, *also, "coded.pieces", F.size("coded.pieces").alias("n_pieces"), "coded.lossless")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled piece ids of every document's whole text."""
    return encode_documents(read_table(spark, data_dir, "documents"))
