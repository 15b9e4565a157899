"""SentencePiece encoding and decoding with batched NumPy.

Words of equal length advance together. At every position, hashes of all
substrings that end there probe the sorted keys of the pieces; the winning
piece is stored as a backpointer, and the best path is read back at the end.

In a byte-pair model the winner isn't the piece of best summed score but the
one that merging would leave there: the one whose merges agree with those of
the piece before it. That gives the model's own segmentation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from prodassure.llm.texts import Rows, WordTable, add_columns, carried, gathered, read_documents, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACED = re.compile(r" +[^ ]*")
# Slots of the memory for pairs of pieces already compared.
_MEMORY = 1 << 20


def _hash_prefixes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of each row, the empty one first."""
    prefixes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        prefixes[:, i + 1] = prefixes[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return prefixes


def _codes(words: list[str], length: int) -> np.ndarray:
    joined = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).reshape(len(words), length).astype(np.uint64)


@dataclass(frozen=True)
class PieceModel:
    """Pieces numbered in the order in which merging makes them: single characters first.

    ``left`` and ``right`` are the two parts a piece is merged from (itself
    for a character); ``merged_keys`` and ``merged`` look a piece up by its parts.
    """

    keys: np.ndarray
    numbers: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged_keys: np.ndarray
    merged: np.ndarray
    ids: np.ndarray
    longest: int
    byte_ids: np.ndarray
    spaces: dict[int, int]
    surface: np.ndarray
    surface_starts: np.ndarray
    surface_lengths: np.ndarray


def read_model(path: str) -> PieceModel:
    """The tables of a SentencePiece byte-pair model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=path)
    size = source.get_piece_size()
    pieces = [source.id_to_piece(i) for i in range(size)]
    byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    special = {*byte_ids.tolist(), *(i for i in range(size) if source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
    scores = {pieces[i]: source.get_score(i) for i in range(size) if i not in special}
    ids = {piece: i for i, piece in enumerate(pieces) if i not in special}

    def parts(piece: str) -> tuple[str, str] | None:
        """The last two parts that merging leaves of a piece; none if it never becomes whole."""
        now = list(piece)
        while len(now) > 2:
            at = max(range(len(now) - 1), key=lambda i: (scores.get(now[i] + now[i + 1], -np.inf), -i))
            if now[at] + now[at + 1] not in scores:
                return None
            now[at : at + 2] = [now[at] + now[at + 1]]
        return now[0], now[1]

    spaces = {len(piece): i for piece, i in ids.items() if set(piece) == {SPACE}}
    usual = [piece for piece in scores if len(piece) == 1 or set(piece) != {SPACE}]
    split = {piece: parts(piece) for piece in usual if len(piece) > 1}
    reached = [piece for piece in usual if len(piece) == 1 or split[piece]]
    ordered = sorted(reached, key=lambda piece: (len(piece) > 1, -scores[piece]))
    number = {piece: i for i, piece in enumerate(ordered)}
    pairs = [split.get(piece) or (piece, piece) for piece in ordered]
    left, right = (np.array([number.get(pair[side], len(ordered)) for pair in pairs]) for side in (0, 1))
    keys = np.zeros(len(ordered), np.uint64)
    for length in {len(piece) for piece in ordered}:
        own = [i for i, piece in enumerate(ordered) if len(piece) == length]
        keys[own] = _hash_prefixes(_codes([ordered[i] for i in own], length))[:, -1]
    by_key = np.argsort(keys)
    made = np.array([i for i, piece in enumerate(ordered) if len(piece) > 1], np.int64)
    merged_keys = left[made] * (len(ordered) + 1) + right[made]
    by_parts = np.argsort(merged_keys)
    surfaces = [bytes([b]) for b in range(256)]
    surfaces = {int(i): surfaces[b] for b, i in enumerate(byte_ids)} | {
        i: piece.replace(SPACE, " ").encode() for piece, i in ids.items()}
    whole = [surfaces.get(i, b"") for i in range(size)]
    lengths = np.array([len(x) for x in whole])
    return PieceModel(
        keys[by_key], by_key, left, right, merged_keys[by_parts], made[by_parts], np.array([ids[p] for p in ordered]),
        max(map(len, ordered)), byte_ids, spaces, np.frombuffer(b"".join(whole), np.uint8), np.cumsum(lengths) - lengths, lengths)


class Encoder:
    """Encodes words, remembering each distinct one."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._ids, self._starts, self._lengths = Rows((), np.int32), Rows((), np.int64), Rows((), np.int64)
        self._words = WordTable(self._learn, self._restart)
        self._seen_pairs, self._seen = np.full(_MEMORY, -1, np.int64), np.zeros(_MEMORY, bool)

    def _restart(self) -> None:
        for rows in (self._ids, self._starts, self._lengths):
            rows.clear()

    def _compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces x and y side by side, found by undoing their merges, latest first."""
        m, ok, live = self.model, np.ones(len(x), bool), np.arange(len(x))
        limit = np.full(len(x), len(m.ids) + 1)
        while len(live):
            pair = x * (len(m.ids) + 1) + y
            at = np.minimum(np.searchsorted(m.merged_keys, pair), len(m.merged_keys) - 1)
            clash = (m.merged_keys[at] == pair) & (m.merged[at] < limit)
            ok[live[clash]] = False
            in_x, in_y = m.right[x], m.left[y]
            open_x = (in_x != x) & ((x > y) | (in_y == y))
            open_y = ~open_x & (in_y != y)
            limit = np.where(open_x, x, y + 1)
            going = (open_x | open_y) & ~clash
            x, y = np.where(open_x, in_x, x)[going], np.where(open_y, in_y, y)[going]
            live, limit = live[going], limit[going]
        return ok

    def _agree(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        pair = x * (len(self.model.ids) + 2) + y
        slot = (pair * 0x9E3779B1 >> 7) % _MEMORY
        (new,) = np.nonzero(self._seen_pairs[slot] != pair)
        answer = self._seen[slot]
        if len(new):
            ok = np.ones(len(new), bool)
            known = np.maximum(x[new], y[new]) < len(self.model.ids)  # nothing merges with an unknown character
            ok[known] = self._compare(x[new][known], y[new][known])
            answer[new] = ok
            self._seen_pairs[slot[new]], self._seen[slot[new]] = pair[new], ok
        return answer

    def _paths(self, words: list[str], length: int) -> list[list[int]]:
        """Piece numbers of words of one length; an unknown character is minus its code, less one."""
        m, codes = self.model, _codes(words, length)
        prefixes, unknown, start = _hash_prefixes(codes), len(m.ids), len(m.ids) + 1
        reach = min(length, m.longest)
        power = np.ones(reach + 1, np.uint64)
        for k in range(reach):
            power[k + 1 : k + 2] = power[k : k + 1] * _BASE
        last, back = np.full((len(words), length + 1), start), np.zeros((len(words), length + 1), np.int64)
        for end in range(1, length + 1):
            sizes = np.arange(1, min(end, reach) + 1)
            parts = prefixes[:, [end]] - prefixes[:, end - sizes] * power[sizes]
            at = np.minimum(np.searchsorted(m.keys, parts), len(m.keys) - 1)
            found = np.where(m.keys[at] == parts, m.numbers[at], -1)
            found[:, 0] = np.where(found[:, 0] < 0, unknown, found[:, 0])
            row, column = np.nonzero(found >= 0)
            value = np.zeros(found.shape, np.int64)
            before = last[row, end - sizes[column]]
            value[row, column] = np.where(before == start, True, self._agree(before, found[row, column]))
            best = value.argmax(1)
            last[:, end], back[:, end] = found[np.arange(len(words)), best], sizes[best]
        paths: list[list[int]] = [[] for _ in words]
        place = np.full(len(words), length)
        rows = np.arange(len(words))
        while len(rows):
            chosen = last[rows, place[rows]]
            chosen = np.where(chosen == unknown, -codes[rows, place[rows] - 1].astype(np.int64) - 1, chosen)
            for row, piece in zip(rows.tolist(), chosen.tolist()):
                paths[row].append(piece)
            place[rows] -= back[rows, place[rows]]
            rows = rows[place[rows] > 0]
        return [path[::-1] for path in paths]

    def _run(self, count: int) -> list[int]:
        """Pieces of spaces alone: merged from the left as soon as a piece exists for the sum."""
        stack: list[int] = []
        for _ in range(count):
            stack.append(1)
            while len(stack) > 1 and stack[-2] + stack[-1] in self.model.spaces:
                stack[-2:] = [stack[-2] + stack[-1]]
        return [self.model.spaces[size] for size in stack]

    def _learn(self, words: list[str]) -> None:
        m = self.model
        cores = [word.lstrip(" ") for word in words]
        by_length: dict[int, list[int]] = {}
        for i, core in enumerate(cores):
            by_length.setdefault(len(core) + 1, []).append(i)
        made: list[list[int]] = [[] for _ in words]
        for length, own in by_length.items():
            step = max(1, 500_000 // length)
            for start in range(0, len(own), step):
                part = own[start : start + step]
                for i, path in zip(part, self._paths([SPACE + cores[i] for i in part], length)):
                    ids = []
                    for piece in path:
                        if piece >= 0:
                            ids.append(int(m.ids[piece]))
                        else:
                            ids += m.byte_ids[list(chr(-piece - 1).encode("utf-8", "replace"))].tolist()
                    extra = len(words[i]) - len(cores[i])
                    if extra:
                        alone = ids[0] == m.spaces[1]
                        ids = self._run(extra + alone) + ids[alone:]
                    made[i] = ids
        lengths = np.fromiter(map(len, made), np.int64, len(made))
        self._starts.extend(self._ids.size + np.cumsum(lengths) - lengths)
        self._lengths.extend(lengths)
        self._ids.extend(np.array([i for ids in made for i in ids], np.int32))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, as the model gives them; an empty text has none."""
        words = [(text.split(" ") if "  " not in text and text[:1] != " " and text[-1:] != " "
                  else [unit[1:] for unit in _SPACED.findall(f" {text}")]) if text else [] for text in
                 (text.replace(SPACE, " ") for text in texts)]
        numbers = self._words.numbers([word for own in words for word in own])
        ids = gathered(self._ids.values, self._starts.values, self._lengths.values, numbers)
        sizes = np.append(0, np.cumsum(self._lengths.values[numbers]))
        ends = sizes[np.cumsum([len(own) for own in words])]
        return np.split(ids, ends[:-1]) if texts else []


def decode(ids: np.ndarray, model: PieceModel) -> str:
    """The text of a document's ids, without the space that encoding puts before it."""
    whole = gathered(model.surface, model.surface_starts, model.surface_lengths, ids).tobytes().decode("utf-8", "replace")
    return whole[1:] if whole[:1] == " " else whole


def _start(model: PieceModel) -> Callable[[list[str | None]], list[list]]:
    encoder = Encoder(model)

    def work(texts: list[str | None]) -> list[list]:
        texts, all_ids, same = [text or "" for text in texts], [], []
        for block in text_blocks(texts):
            ids = encoder.encode(texts[block])
            all_ids += ids
            same += [decode(own, model) == text.replace(SPACE, " ") for own, text in zip(ids, texts[block])]
        return [all_ids, [len(ids) for ids in all_ids], same]

    return work


def encode_pieces(docs: DataFrame, keep: list[str], model_path: str | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with piece_ids, n_pieces, and whether decoding gives the text back.

    ``model_path`` defaults to the byte-pair model in the folder TOKENIZER_DIR.
    It is read here once and sent to the tasks. A null text counts as empty.
    The model writes spaces as U+2581, so that character decodes to a space.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    held = docs.sparkSession.sparkContext.broadcast(model)
    added = "piece_ids array<int>, n_pieces long, decodes boolean"
    made = add_columns(docs, keep, added, partial(_start_held, held))
    return made.select(*carried(keep), "piece_ids", "n_pieces", "decodes")


def _start_held(held):
    return _start(held.value)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each checked by decoding them."""
    return encode_pieces(read_documents(spark, data_dir), ["doc_id"])
