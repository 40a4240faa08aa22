"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings by merge rank.  The same vocabulary is written as a sentencepiece
BPE model: each byte becomes one character, a piece's score is its negative rank (so the lowest
rank merges first, leftmost on ties) and text is not normalised.  A text is first cut by the
split pattern; each distinct cut piece is encoded once per cache filling, and decoding maps every
id back to its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import accumulate, chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as sp_model

from tessera.llm.batches import map_text

#: Split pattern that the public byte-level rank files were made with.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
)
#: Texts of characters up to this one (Latin letters) are cut by the quicker ``re`` module.
LAST_LATIN = 0x024F

#: Byte b is written as the character FIRST_CHAR + b, away from characters with a meaning of their own.
FIRST_CHAR = 0x0100
#: Cut pieces remembered per task before the memory is emptied, and the longest one remembered.
CACHE_PIECES = 500_000
CACHE_LONGEST = 64


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a ``.tiktoken`` rank file, at the index of their rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, f))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def to_model(vocabulary: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece BPE model whose ids are the ranks."""
    model = sp_model.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece="".join(chr(FIRST_CHAR + b) for b in token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sp_model.ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    trainer.model_type = sp_model.TrainerSpec.BPE
    trainer.vocab_size = len(vocabulary) + 1
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normal = model.normalizer_spec
    normal.name = "identity"
    normal.add_dummy_prefix = normal.remove_extra_whitespaces = normal.escape_whitespaces = False
    return model.SerializeToString()


def _latin_pattern(pattern: str) -> str:
    """The pattern with its character classes spelled out, for texts of Latin characters only."""
    latin = "".join(map(chr, range(LAST_LATIN + 1)))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(name, re.escape("".join(regex.findall(name, latin))))
    return pattern


class ByteBpe:
    """Encoder and decoder for one task; ids travel as little-endian 32-bit integers."""

    def __init__(self, model: bytes, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        self._model = SentencePieceProcessor(model_proto=model)
        self._vocabulary = vocabulary
        self._cut_any = regex.compile(pattern).findall
        self._cut_latin = re.compile(_latin_pattern(pattern)).findall
        self._beyond_latin = re.compile(f"[^\\0-{chr(LAST_LATIN)}]").search
        self._known: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        return (self._cut_any if self._beyond_latin(text) else self._cut_latin)(text)

    def _learn(self, pieces: list[str]) -> None:
        """Encode cut pieces that are not known yet, all in one call."""
        # 0xFF never occurs in UTF-8, so it can stand between the pieces while bytes become characters.
        raw = "\udcff".join(pieces).encode("utf-8", "surrogateescape")
        mapped = (np.frombuffer(raw, "u1").astype("<u2") + FIRST_CHAR).tobytes().decode("utf-16-le")
        ids = self._model.encode(mapped.split(chr(FIRST_CHAR + 0xFF)), out_type=int, num_threads=1)
        flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, ids))]
        self._known.update(zip(pieces, map(flat.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        cuts = [self._cut(text) for text in texts]
        if len(self._known) > CACHE_PIECES:
            self._known.clear()
        if new := list(set().union(*cuts).difference(self._known)):
            self._learn(new)
        ids = [b"".join(map(self._known.__getitem__, cut)) for cut in cuts]
        for piece in new:
            if len(piece) > CACHE_LONGEST:
                del self._known[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(
    df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", pattern: str = SPLIT_PATTERN,
    with_ids: bool = True,
) -> DataFrame:
    """Encode every whole text, decode the ids again and return one row per row of ``df``.

    Columns: the key, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers),
    ``decoded_sha256`` (of the decoded bytes) and, with ``with_ids``, the ids themselves.  A null
    text counts as empty and an empty text has no tokens; repeated rows come out as often as they
    come in.  The rank file is read where the job is started and sent to the tasks.
    """
    vocabulary = read_ranks(rank_file)
    shared = df.sparkSession.sparkContext.broadcast((to_model(vocabulary), vocabulary))

    def make():
        bpe = ByteBpe(*shared.value, pattern)

        def run(texts):
            rows = []
            for ids in bpe.encode([(raw or b"").decode() for raw in texts]):
                row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                rows.append(row + ((np.frombuffer(ids, "<i4"),) if with_ids else ()))
            return list(zip(*rows, strict=True))

        return run

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return map_text(df, text, {key: key}, make, schema)
