"""Token ids of whole texts with a SentencePiece byte-pair model, and texts from ids.

A batch of texts is parted into words, and its distinct new words are encoded
together by vectorised merge rounds: all their symbols lie in one flat array; in
each round every word finds the best-ranked pair it holds, all places of that
pair merge at once from the left, and the array is compacted, until no word
holds a pair that the vocabulary joins. Each worker remembers the words it has
met, so frequent words are encoded once.

The ids are those of the sentencepiece library for models with byte fallback
and without text normalisation; other models are refused. A NULL text counts as
empty and has no ids. Repeated rows and ids are encoded one by one. An empty
table gives an empty one.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tideway.llm.text import read_documents

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
#: Words a worker remembers; beyond them it starts afresh.
REMEMBERED = 500_000
_NEVER = np.int32(2**31 - 1)

# every byte that is no part of a valid character becomes a character of its own
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The merges of a model as arrays over symbols: first its pieces, then every other character."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        if library.normalize("ﬁ  A ") != f"{SPACE}ﬁ{SPACE * 2}A{SPACE}" or not any(map(library.is_byte, range(size))):
            raise ValueError("only models with byte fallback and without text normalisation are supported")
        names = [library.id_to_piece(i) for i in range(size)]
        joined = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        scores = -np.array([library.get_score(i) for i in joined])
        self._symbols = [names[i] for i in joined]
        self._symbols += sorted({c for p in self._symbols for c in p}.difference(self._symbols))
        self._count = len(self._symbols)
        self._piece_id = np.full(self._count, -1, np.int32)
        self._piece_id[: len(joined)] = joined
        self._byte_id = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        number = {s: i for i, s in enumerate(self._symbols)}
        self._char = np.arange(0x110000, dtype=np.int64) + self._count
        for c, i in number.items():
            if len(c) == 1:
                self._char[ord(c)] = i
        rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        pairs = [(number[p[:i]], number[p[i:]], n) for n, p in enumerate(self._symbols) for i in range(1, len(p)) if p[:i] in number and p[i:] in number]
        left, right, whole = np.array(pairs, np.int64).reshape(-1, 3).T
        order = np.argsort(self._key(left, right))
        self._pairs, self._whole = self._key(left, right)[order], whole[order]
        self._rank = rank[self._whole]
        # A merged piece that can at once join a neighbour at no worse rank must do so before the next equal pair.
        soonest = np.full(self._count, _NEVER)
        np.minimum.at(soonest, np.concatenate([left, right]), np.tile(rank[whole], 2))
        self._alone = np.zeros(len(scores), bool)
        self._alone[rank[soonest[: len(rank)] <= rank]] = True
        self._touching = np.unique([self._key(*self._char[[ord(a), ord(b)]]) for p in self._symbols for a, b in zip(p, p[1:])])

        # Words end before a space that follows another character, if no piece reaches across.
        whole_text = any(SPACE in p.lstrip(SPACE) for p in self._symbols)
        longest = max((len(p) for p in self._symbols if not p.strip(SPACE)), default=1)
        self._words = re.compile("(?s).+" if whole_text else f" {{{longest}}}(?= )| *[^ ]+| +").findall
        self._known: dict[str, bytes] = {}

        text = [b"" if library.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self._byte_id.tolist()):
            text[i] = bytes([b])
        text[library.unk_id()] = " ⁇ ".encode()
        self._text = text
        self._led = {i for i, p in enumerate(names) if p.startswith(SPACE)}

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._count + 0x110000) + right

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        parted = [self._words(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = list(set().union(*parted).difference(self._known))
        if new:
            self._known.update(zip(new, self._merge(new)))
        known = self._known
        return [np.frombuffer(b"".join([known[w] for w in words]), np.int32) for words in parted]

    def _merge(self, words: list[str]) -> list[bytes]:
        """The 32-bit ids of each word, by merge rounds over all words at once."""
        flat = "".join(words).replace(" ", SPACE)
        symbol = self._char[np.frombuffer(flat.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        # characters that stand side by side in no piece never merge: what lies between such places is merged by itself
        ends = (word[1:] != word[:-1]) | ~np.isin(self._key(symbol[:-1], symbol[1:]), self._touching)
        part = np.cumsum(np.concatenate([[False], ends]), dtype=np.int32)
        place = np.arange(len(symbol), dtype=np.int32)
        rank, whole = np.full(len(symbol), _NEVER), np.zeros(len(symbol), np.int64)  # of each symbol joined with the next one
        fresh = np.flatnonzero(~ends)
        done = []
        while True:
            rank[fresh], whole[fresh] = self._look_up(symbol[fresh], symbol[fresh + 1])
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff([*starts, len(part)]))
            over = best == _NEVER
            done.append((place[over], symbol[over]))
            symbol, part, place, rank, whole, best = (x[~over] for x in (symbol, part, place, rank, whole, best))
            if not len(symbol):
                break
            hit = rank == best
            at = np.arange(len(hit))
            first = hit & ~np.concatenate([[False], hit[:-1]])
            merge = hit & ((at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0)
            single = np.flatnonzero(merge & self._alone[best])
            if len(single):  # of these, only the leftmost of each part
                merge[single[1:][part[single[1:]] == part[single[:-1]]]] = False
            symbol[merge] = whole[merge]
            keep = ~np.concatenate([[False], merge[:-1]])
            symbol, part, place, rank, whole, merge = (x[keep] for x in (symbol, part, place, rank, whole, merge))
            # only pairs with a merged piece have changed
            rank[merge] = _NEVER
            fresh = np.flatnonzero((merge[:-1] | merge[1:]) & (part[1:] == part[:-1]))
        order = np.argsort(np.concatenate([p for p, _ in done]), kind="stable")
        place, symbol = (np.concatenate(x)[order] for x in zip(*done))
        ids, lengths = self._ids(symbol)
        ends = np.cumsum(np.bincount(word[place], weights=lengths, minlength=len(words)).astype(np.int64) * 4).tolist()
        body = ids.tobytes()
        return [body[a:b] for a, b in zip([0, *ends], ends)]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each symbol of `left` with that of `right`."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._rank[at], _NEVER), self._whole[at]

    def _ids(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols in a row, and how many each has: a character without a piece has one for each of its bytes."""
        known = np.where(symbol < self._count, self._piece_id[np.minimum(symbol, self._count - 1)], -1)
        lacking = np.flatnonzero(known < 0)
        lengths = np.ones(len(symbol), np.int64)
        chars = [self._symbols[s] if s < self._count else chr(s - self._count) for s in symbol[lacking].tolist()]
        encoded = [c.encode() for c in chars]
        lengths[lacking] = [len(b) for b in encoded]
        ids = np.repeat(known, lengths)
        ids[ids < 0] = self._byte_id[np.frombuffer(b"".join(encoded), np.uint8)]
        return ids.astype(np.int32), lengths

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts before every text is taken off again."""
        text = b"".join([self._text[i] for i in ids]).decode("utf-8", "each-byte")
        led = next((i in self._led for i in ids if self._text[i]), False)
        return text[1:] if led else text


@functools.lru_cache(maxsize=2)
def _worker_model(model: bytes) -> PieceModel:
    """The worker's model, kept from task to task."""
    return PieceModel(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every row: the token ids of its whole text, without begin or end ids."""
    model = _read(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_model(model)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = coder.encode(part.column(1).to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=[id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(rows: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, text) of every row: the text that its `ids` stand for, empty for NULL."""
    model = _read(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _worker_model(model)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [coder.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[id_col, "ids", "text"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(rows[id_col], rows["ids"]).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text decoded from them.

    `tokenizer_dir` holds the model file and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    decoded = decode_ids(encode_texts(read_documents(spark, folder), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
