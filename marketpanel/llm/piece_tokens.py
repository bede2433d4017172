"""Encoding to SentencePiece tokens and back, with very long texts split over many tasks.

The best segmentation has the largest sum of piece scores.  Over a chunk of text, all that matters
of what came before is how many of its characters the last piece has taken already, so a chunk is a
small matrix in max-plus algebra: the best score for each way in and each way out.  Chunks of a long
text give their matrices side by side.  The matrices are combined in order, which settles the state
at every chunk boundary, and each chunk is then traced back by itself.

Pieces do not run from a word into the following space, so the state is settled again at each word,
and the segmentation of a word can be kept for the next time it occurs.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketpanel.llm.texts import text_key

SPACE = "▁"
#: Texts of more characters are split into chunks of this size.
CHUNK = 1 << 15
#: Words kept with their tokens in each process.
KEPT_WORDS = 150_000
#: Spaces go with the word that follows them; a line feed stands alone.
UNIT = re.compile(" *[^ \n]+|\n| +")
RESULT = "struct<ids: array<int>, exact: boolean>"


class Pieces:
    """A vocabulary with scores, and the dynamic program over it."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        """``byte_ids``: the ids of the 256 single bytes, which spell characters that have no piece."""
        if any(re.search(f"[^{SPACE}]{SPACE}|\n| ", piece) for piece in pieces):
            raise ValueError("pieces must not run past the end of a word")
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        special = {*byte_ids}
        #: Tree of the pieces by character: [children, score and id of the piece that ends here, or None].
        self.tree: dict = {}
        for i, piece in enumerate(pieces):
            if i not in special and scores[i] > -math.inf:
                children = self.tree
                for character in piece.replace(SPACE, " "):
                    node = children.setdefault(character, [{}, None, None])
                    children = node[0]
                node[1:] = scores[i], i
        self.longest = max(map(len, pieces))
        self.byte_score = min(s for s in scores if s > -math.inf) - 10
        self.spelled = [b"" if s == -math.inf else piece.replace(SPACE, " ").encode() for piece, s in zip(pieces, scores, strict=True)]
        for value, i in enumerate(byte_ids):
            self.spelled[i] = bytes([value])
        self.costs = np.array(scores)
        self.costs[byte_ids] = self.byte_score
        self.words: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Reads a model file.

        Models built by merging store each piece's rank instead of a log-probability.  Their pieces
        come in order of frequency, so the score is then that of a word of this rank by Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        scores = [model.get_score(i) for i in range(n)]
        usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in range(n)]
        if all(s == int(s) for s in scores):
            scores = [-math.log(2 - s) for s in scores]
        scores = [s if ok else -math.inf for s, ok in zip(scores, usable, strict=True)]
        return cls([model.id_to_piece(i) for i in range(n)], scores, [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)])

    def paths(self, text: str, start: int, stop: int) -> tuple[list[float], list[int], list[int]]:
        """By position: the best score to reach it from ``start``, and where the last piece begins, and its id.

        Pieces begin before ``stop`` but may end after it.  An id of -1 spells one character in bytes.
        """
        size = min(len(text), stop + self.longest) + 1
        best, begin, ids = [-math.inf] * size, [0] * size, [-1] * size
        best[start] = 0.0
        tree, longest, nothing = self.tree, self.longest, -math.inf
        for i in range(start, stop):
            here = best[i]
            if here == nothing:
                continue
            children, end = tree, i
            for character in text[i : i + longest]:
                node = children.get(character)
                if node is None:
                    break
                children, score, piece = node
                end += 1
                if score is not None and here + score > best[end]:
                    best[end], begin[end], ids[end] = here + score, i, piece
            single = tree.get(text[i])
            if single is None or single[1] is None:  # no piece for this character alone
                total = here + self.byte_score * len(text[i].encode())
                if total > best[i + 1]:
                    best[i + 1], begin[i + 1], ids[i + 1] = total, i, -1
        return best, begin, ids

    def trace(self, text: str, start: int, stop: int, end: int) -> bytes:
        """The ids of the best way from ``start`` to ``end`` as 32-bit integers."""
        _, begin, ids = self.paths(text, start, stop)
        found: list[int] = []
        while end > start:
            piece, end_before = ids[end], begin[end]
            if piece >= 0:
                found.append(piece)
            else:
                found += [self.byte_ids[value] for value in reversed(text[end_before].encode())]
            end = end_before
        found.reverse()
        return array("i", found).tobytes()

    def word(self, text: str) -> bytes:
        found = self.words.get(text)
        if found is None:
            found = self.trace(text, 0, len(text), len(text))
            if len(text) < 64:
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                self.words[text] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The tokens of a text; it counts as if a space stood before it."""
        return np.frombuffer(b"".join(map(self.word, UNIT.findall(f" {text}"))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def transfer(self, text: str, size: int) -> np.ndarray:
        """The chunk ``text[:size]`` as a matrix: by characters taken before, and taken of the next.

        ``text`` goes on beyond the chunk by up to the longest piece, or ends with it.
        """
        n = self.longest
        matrix = np.full((n, n), -math.inf)
        # Between the first and the last word that begin well inside, every way takes the same pieces.
        units = [m.start() for m in UNIT.finditer(text) if n <= m.start() < size]
        if units:
            cut, last = units[0], units[-1]
            ids = np.frombuffer(b"".join(map(self.word, UNIT.findall(text[cut:last]))), np.int32)
            tail = self.costs[ids].sum() + np.array(self.paths(text, last, size)[0][size : size + n])
        for taken in range(min(n, size + 1)):
            if units:
                out = self.paths(text, taken, cut)[0][cut] + tail
            else:
                out = self.paths(text, taken, size)[0][size : size + n]
            matrix[taken, : len(out)] = out
        return matrix

    def encode_chunk(self, text: str, size: int, taken: int, out: int) -> bytes:
        """The ids of the pieces that begin in the chunk, given the states at its two ends."""
        units = [m.start() for m in UNIT.finditer(text) if taken <= m.start() <= size]
        first = next((u for u in units if u >= taken), None)
        last = units[-1] if units else None
        end = size + out
        if first is None or last == first and first == taken or last is None:
            return self.trace(text, taken, size, end)
        head = self.trace(text, taken, first, first)
        body = b"".join(map(self.word, UNIT.findall(text[first:last])))
        return head + body + self.trace(text, last, size, end)


def states(matrices: list[np.ndarray]) -> list[int]:
    """Characters taken at each chunk boundary on the best path; both ends of the text take none."""
    best, choices = np.full(matrices[0].shape[0], -math.inf), []
    best[0] = 0
    for matrix in matrices:
        total = best[:, None] + matrix
        choices.append(total.argmax(0))
        best = total.max(0)
    found = [0]
    for choice in reversed(choices):
        found.append(int(choice[found[-1]]))
    return found[::-1]


@lru_cache(maxsize=1)
def _pieces(pieces: tuple, scores: tuple, byte_ids: tuple) -> Pieces:
    """One instance for each process, so that kept words serve all of its tasks."""
    return Pieces(list(pieces), list(scores), list(byte_ids))


def _encode_long(texts: DataFrame, parts: tuple, longest: int, chunk: int) -> DataFrame:
    """(of, ids) for the texts of more than one chunk, with every chunk in a task of its own."""

    def transfer(text: pa.Array, size: pa.Array) -> pa.Array:
        own = _pieces(*parts)
        found = [own.transfer(*x).ravel().tolist() for x in zip(text.to_pylist(), size.to_pylist(), strict=True)]
        return pa.array(found, pa.list_(pa.float64()))

    def settle(chunks: pa.Array) -> pa.Array:
        found = [states([np.reshape(x["matrix"], (longest, longest)) for x in row]) for row in chunks.to_pylist()]
        return pa.array(found, pa.list_(pa.int32()))

    def encode(text: pa.Array, size: pa.Array, taken: pa.Array, out: pa.Array) -> pa.Array:
        own = _pieces(*parts)
        rows = zip(*(x.to_pylist() for x in (text, size, taken, out)), strict=True)
        return pa.array([np.frombuffer(own.encode_chunk(*row), np.int32) for row in rows], pa.list_(pa.int32()))

    # A copy of a text is encoded once.
    whole = texts.select(text_key(F.col("text")).alias("of"), F.concat(F.lit(" "), "text").alias("text")).dropDuplicates(["of"])
    at = F.col("k") * chunk
    pieces = whole.withColumns({"n": F.length("text"), "k": F.explode(F.sequence(F.lit(0), F.expr(f"cast((length(text) - 1) div {chunk} as int)")))})
    pieces = pieces.select("of", "k", F.substring("text", at + 1, F.lit(chunk + longest)).alias("text"), F.least(F.lit(chunk), F.col("n") - at).cast("int").alias("size"))
    matrix = F.arrow_udf(transfer, "array<double>")("text", "size")
    chained = pieces.select("of", "k", matrix.alias("matrix")).groupBy("of").agg(F.array_sort(F.collect_list(F.struct("k", "matrix"))).alias("chunks"))
    settled = chained.select("of", F.arrow_udf(settle, "array<int>")("chunks").alias("states"))
    traced = pieces.join(settled, "of").select("of", "k", F.arrow_udf(encode, "array<int>")("text", "size", F.get("states", "k"), F.get("states", F.col("k") + 1)).alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("k", "ids")))
    return traced.groupBy("of").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))


def encode_texts(texts: DataFrame, model: Pieces, chunk: int = CHUNK) -> DataFrame:
    """``texts`` with the columns ids, the tokens of ``text``, and exact.

    ``exact`` states whether decoding gives the text back.  A null or empty text has no tokens.
    """
    parts = (tuple(model.pieces), tuple(model.scores), tuple(model.byte_ids))

    def encode(column: pa.Array) -> pa.Array:
        own = _pieces(*parts)
        found, exact = [], []
        for text in column.to_pylist():
            ids = own.encode(text) if text else np.zeros(0, np.int32)
            found.append(ids)
            exact.append(not text or own.decode(ids) == text)
        offsets = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
        return pa.StructArray.from_arrays([ids, pa.array(exact)], ["ids", "exact"])

    def exact(ids: pa.Array, text: pa.Array) -> pa.Array:
        own = _pieces(*parts)
        return pa.array([own.decode(np.array(x)) == y for x, y in zip(ids.to_pylist(), text.to_pylist(), strict=True)])

    texts = texts.drop("ids", "exact")
    is_long = F.coalesce(F.length("text") >= chunk, F.lit(False))
    short = texts.where(~is_long).withColumn("_found", F.arrow_udf(encode, RESULT)("text"))
    short = short.withColumns({"ids": F.col("_found.ids"), "exact": F.col("_found.exact")}).drop("_found")
    long = texts.where(is_long)
    joined = long.withColumn("_of", text_key(F.col("text"))).join(_encode_long(long, parts, model.longest, chunk).withColumnRenamed("of", "_of"), "_of").drop("_of")
    return short.unionByName(joined.withColumn("exact", F.arrow_udf(exact, "boolean")("ids", "text")))


def decode_texts(tokens: DataFrame, model: Pieces) -> DataFrame:
    """``tokens`` with the column text, spelled by the array ``ids``; null ids give a null text."""
    parts = (tuple(model.pieces), tuple(model.scores), tuple(model.byte_ids))

    def decode(ids: pa.Array) -> pa.Array:
        own = _pieces(*parts)
        return pa.array([None if x is None else own.decode(np.array(x, np.int32)) for x in ids.to_pylist()], pa.string())

    return tokens.withColumn("text", F.arrow_udf(decode, "string")("ids"))
