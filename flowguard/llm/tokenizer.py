"""SentencePiece encoding and decoding as column expressions. No shuffle is required."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flowguard.functions.literals import array_literal
from flowguard.llm.batches import (
    code_points,
    list_array,
    counts_to_offsets,
    string_bytes,
    iter_text_chunks,
)
from flowguard.llm.viterbi import INSIDE, Segmenter

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARKER = "▁"
REMEMBERED_RUNS = 1 << 18
_BIGRAM_HASH_BITS = 22

# The smallest code points that need one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)


def default_model_path() -> Path:
    """Return the path of the default 32,000-piece model under $TOKENIZER_DIR."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"name a model file, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)


class PieceTokenizer:
    """Tokenizer for a unigram or BPE SentencePiece model, which is serialized with the tasks.

    Token IDs match those of the `sentencepiece` package, which is used here only for normalisation.
    Control token names are treated as plain text. User-defined pieces are never split and are
    matched leftmost-longest.
    """

    def __init__(self, model_bytes: bytes):
        self._serialized = model_bytes
        self._model = model = _parse_model_proto(model_bytes)
        spec = model.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and byte-pair models that mark word starts are supported"
            )
        if spec.model_type == spec.BPE and any(
            p.type == p.UNUSED for p in model.pieces
        ):
            raise ValueError("byte-pair models with unused pieces are not supported")

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "PieceTokenizer":
        """Load a `.model` file from `path`, which defaults to `default_model_path()`."""
        return cls(Path(path or default_model_path()).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token IDs: an empty array for empty text, null for null.

        Out-of-vocabulary characters are encoded as bytes if the model has byte fallback, otherwise
        as the unknown token. Invalid UTF-8 is treated as the replacement character.
        """
        return self._from_ids(text, "array<int>", lambda ids: ids)

    def count(self, text: Column | str) -> Column:
        """Count tokens without transferring their IDs to the JVM. Null input returns null."""
        return self._from_ids(text, "int", pc.list_value_length)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text. Null input returns null.

        Text round-trips unless the model normalised it, a character could not be encoded, or it
        contains the space marker U+2581. Control tokens are dropped. Null and out-of-range IDs
        decode as the unknown token, and invalid UTF-8 as the replacement character.
        """
        surfaces = (
            base64.b64encode(self._surface(piece)).decode()
            for piece in self._model.pieces
        )
        vocab = array_literal(surfaces, "binary").cast("array<string>")
        pieces = F.transform(ids, lambda piece_id: F.get(vocab, piece_id))
        text = F.make_valid_utf8(
            F.array_join(pieces, "", self._model.trainer_spec.unk_surface)
        )
        if self._model.normalizer_spec.add_dummy_prefix:
            return F.regexp_replace(text, r"\A ", "")
        return text

    def _surface(self, piece) -> bytes:
        if piece.type == piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        if piece.type == piece.UNKNOWN:
            return self._model.trainer_spec.unk_surface.encode()
        return (
            b""
            if piece.type == piece.CONTROL
            else piece.piece.replace(SPACE_MARKER, " ").encode()
        )

    def _from_ids(
        self,
        text: Column | str,
        return_type: str,
        postprocess: Callable[[pa.Array], pa.Array],
    ) -> Column:
        model_bytes = self._serialized

        @F.arrow_udf(return_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = None
            for texts in iter_text_chunks(batches):
                encoder = encoder or _Encoder(model_bytes)
                yield postprocess(encoder.encode(texts))
            if encoder:
                encoder.forget()

        return encode(F.make_valid_utf8(text))


class _Encoder:
    """Per-task batch encoder.

    If a character bigram occurs in no piece, no token can span it. Texts are split at these
    boundaries into runs, mostly words, whose token IDs are cached. The uncached runs of each
    batch are segmented in one vectorised search.
    """

    def __init__(self, model_bytes: bytes):
        model = _parse_model_proto(model_bytes)
        scores = {p.piece: p.score for p in model.pieces if p.type == p.NORMAL}
        spec = model.trainer_spec
        vocab = {p.piece: i for i, p in enumerate(model.pieces)}
        self._normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self._segmenter = Segmenter(scores, by_merges=spec.model_type == spec.BPE)
        self._unknown_id = next(
            i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN
        )
        byte_ids = [
            vocab[f"<0x{byte:02X}>"] for byte in range(256) if spec.byte_fallback
        ]
        piece_ids = [
            vocab[p] if p in scores else self._unknown_id
            for p in self._segmenter.pieces
        ]
        self._byte_ids = np.int32(byte_ids)
        self._piece_ids = np.int32(piece_ids)
        symbols = sorted(
            (p.piece for p in model.pieces if p.type == p.USER_DEFINED), key=len
        )
        self._symbol = symbols and re.compile(
            f"({'|'.join(map(re.escape, symbols[::-1]))})"
        )
        self._packed_symbols = {
            symbol: np.int32(vocab[symbol]).tobytes() for symbol in symbols
        }
        self.forget()

        pieces = [*scores, *symbols]
        self._crossable = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        piece_ends = (
            np.cumsum([len(piece) for piece in pieces], dtype=np.int64)[:-1] - 1
        )
        self._crossable[np.delete(_hash_char_bigrams("".join(pieces)), piece_ends)] = (
            True
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        runs, run_offsets = self._cut(
            [self._normalize(text or "") for text in texts.to_pylist()]
        )
        runs = runs.dictionary_encode()
        packed, offsets = string_bytes(
            self._packed_ids(runs.dictionary).take(runs.indices)
        )
        ids = packed.view(np.int32)
        offsets = offsets[run_offsets] // 4
        if not self._byte_ids.size:
            ids, offsets = self._fuse_unknowns(ids, offsets)
        return pc.if_else(texts.is_valid(), list_array(ids, offsets), None)

    def forget(self) -> None:
        """Clear the run cache eagerly, since the Python worker is reused for other tasks."""
        self._runs, self._packed = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into runs. Return all runs and the offsets that delimit each text's runs."""
        joined = "".join(texts)
        text_starts = counts_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._crossable[_hash_char_bigrams(joined)]
        is_boundary[text_starts] = True
        utf8_bytes = joined.encode()
        is_char_start = np.append(
            np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80, True
        )
        offsets = np.flatnonzero(is_char_start)[is_boundary]
        runs = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8_bytes)
        )
        return runs, np.searchsorted(np.flatnonzero(is_boundary), text_starts)

    def _packed_ids(self, runs: pa.Array) -> pa.Array:
        """Return the token IDs of each run as bytes, using the cache. Runs must be distinct."""
        batch_idx = pc.index_in(self._runs, runs)
        cache_idx = np.full(len(runs), -1)
        cache_idx[batch_idx.drop_null().to_numpy()] = np.flatnonzero(
            batch_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses], new_runs = len(self._runs) + np.arange(
            len(misses)
        ), runs.take(misses)
        encode_runs = self._search_around_symbols if self._symbol else self._search
        self._runs = pa.concat_arrays([self._runs, new_runs])
        self._packed = pa.concat_arrays(
            [self._packed, encode_runs(new_runs.to_pylist())]
        )
        packed = self._packed.take(cache_idx)
        if len(self._runs) > REMEMBERED_RUNS:
            self._runs, self._packed = runs, packed
        return packed

    def _search(self, runs: list[str]) -> pa.Array:
        piece_indices = self._segmenter.segment_all(runs)
        ids = self._piece_ids[piece_indices]
        counts = (piece_indices != INSIDE).astype(np.int64)
        if self._byte_ids.size:
            ids, counts = self._fall_back(code_points("".join(runs)), ids, counts)
        else:
            ids = np.repeat(ids, counts)
        offsets = (
            4 * counts_to_offsets(counts)[counts_to_offsets([len(run) for run in runs])]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(runs), buffers)

    def _search_around_symbols(self, runs: list[str]) -> pa.Array:
        """Encode runs by matching user-defined pieces and segmenting the spans between them."""
        splits = [self._symbol.split(run) for run in runs]
        spans = list({span for parts in splits for span in parts[::2]})
        packed = (
            dict(zip(spans, self._search(spans).to_pylist())) | self._packed_symbols
        )
        return pa.array(
            [b"".join(map(packed.get, parts)) for parts in splits], pa.large_binary()
        )

    def _fall_back(
        self, char_codes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters. Return IDs and per-character token counts."""
        is_unknown = (ids == self._unknown_id) & (counts > 0)
        unknown_codes = char_codes[is_unknown]
        counts = counts.copy()
        counts[is_unknown] = np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, unknown_codes, "right"
        )
        utf8_bytes = np.frombuffer(
            unknown_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, counts)
        ids[ids == self._unknown_id] = self._byte_ids[utf8_bytes]
        return ids, counts

    def _fuse_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into one."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown_id) | (ids[:-1] != self._unknown_id)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], counts_to_offsets(keep_mask)[offsets]


def _parse_model_proto(model_bytes: bytes):
    return sentencepiece_model_pb2.ModelProto.FromString(model_bytes)


def _hash_char_bigrams(text: str) -> np.ndarray:
    """Hash each character bigram. A collision only causes a missed split."""
    codes = code_points(text)
    return (codes[:-1] * np.uint32(2053) + codes[1:]) & np.uint32(
        (1 << _BIGRAM_HASH_BITS) - 1
    )
