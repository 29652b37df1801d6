"""SentencePiece encoding and decoding, using an Aho-Corasick automaton and one Viterbi pass."""

from collections import deque
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedmetrics.llm.arrays import iter_text_chunks
from feedmetrics.llm.tables import read_corpus_table, sanitize_text
from feedmetrics.llm.words import (
    ID_LIST_TYPE,
    CHUNK_BYTES,
    WordCache,
    find_split_positions,
    read_vocabulary,
    split_words,
)
from feedmetrics.sources.workspace import distribute_package

MODEL_FILE = "piece_bpe_32k.model"

# Fixed by the model format: the whitespace marker, the decoded text of an unknown piece, and the
# penalty subtracted from the lowest piece score for an unknown character.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_DECODE_BATCH_SIZE = 500


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, follow_merges: bool | None = None
) -> DataFrame:
    """Add `piece_ids`, the best segmentation of each full `text` into the model's pieces.

    Also adds `round_trip`, which is true if the ids decode to the original text.

    Unigram scores are log probabilities, and the best segmentation maximizes their sum. BPE scores
    are merge ranks, and the language model is trained only on the segmentation the merges produce.
    With `follow_merges`, the default for BPE models, the search therefore allows only adjacent
    pieces that BPE would leave unmerged. Both modes produce the same ids as the sentencepiece
    library, except that user-defined symbols get no precedence.

    Null and empty texts have no ids. Out-of-vocabulary characters fall back to bytes, or to the
    unknown id if the model has no byte pieces. All rows are kept, regardless of other columns.
    """
    distribute_package(docs.sparkSession)
    definition = read_vocabulary(model_path, MODEL_FILE)

    @F.arrow_udf("struct<piece_ids: array<int>, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch, CHUNK_BYTES)
        ):
            ids = _get_encoder(definition, follow_merges).encode(texts)
            round_trip = pc.equal(_get_decoder(definition).decode(ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, round_trip], ["piece_ids", "round_trip"]
            )

    encoded = encode(sanitize_text())
    return docs.withColumns(
        {name: encoded[name] for name in ("piece_ids", "round_trip")}
    )


def decode_pieces(encoded_docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded_text` by decoding each row's `piece_ids`.

    The result is the original text after model normalization; a literal U+2581 decodes to a space.
    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids are treated as unknown. Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    distribute_package(encoded_docs.sparkSession)
    definition = read_vocabulary(model_path, MODEL_FILE)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE):
                yield _get_decoder(definition).decode(
                    id_lists[start : start + _DECODE_BATCH_SIZE]
                )

    ids = F.coalesce(F.col("piece_ids").cast("array<int>"), F.array())
    return encoded_docs.withColumn("decoded_text", decode(ids))


class PieceAutomaton:
    """Aho-Corasick automaton that finds all pieces ending at each input character.

    Each state is a prefix of a piece. Its failure link points to its longest suffix that is a
    state, and its output link to its longest suffix that is a piece. State 0 is the empty prefix.
    """

    def __init__(self, piece_ids: Mapping[str, int]) -> None:
        self.edges: list[dict[str, int]] = [{}]
        self.piece: list[int | None] = [None]
        for text, piece_id in piece_ids.items():
            state = 0
            for character in text:
                state = self.edges[state].setdefault(character, len(self.edges))
                if state == len(self.edges):
                    self.edges.append({})
                    self.piece.append(None)
            self.piece[state] = piece_id

        self.failure, self.output = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque(self.edges[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                suffix = self.failure[state] = self.step(
                    self.failure[parent], character
                )
                self.output[state] = (
                    self.output[suffix] if self.piece[suffix] is None else suffix
                )
                queue.append(state)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.edges[state]:
            state = self.failure[state]
        return self.edges[state].get(character, 0)


class PieceEncoder:
    """Viterbi encoder. Uses the sentencepiece library only to load the model and normalize text."""

    def __init__(self, definition: bytes, follow_merges: bool | None = None) -> None:
        model = SentencePieceProcessor(model_proto=definition)
        all_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self._normalise = model.normalize
        self._unknown = model.unk_id()
        self._texts = [model.id_to_piece(piece_id) for piece_id in all_ids]
        self._scores = [model.get_score(piece_id) for piece_id in all_ids]
        self._byte_ids = {
            _parse_byte_piece(self._texts[i]): i for i in all_ids if model.is_byte(i)
        }
        pieces = {
            self._texts[i]: i
            for i in all_ids
            if not any(fn(i) for fn in reserved_checks)
        }
        self._score_of = {
            text: self._scores[piece_id] for text, piece_id in pieces.items()
        }
        self._unknown_score = min(self._score_of.values()) - _UNKNOWN_PENALTY

        if follow_merges is None:
            follow_merges = all(score.is_integer() for score in self._scores)
        self._may_follow = lru_cache(2**18)(self._stay_apart) if follow_merges else None
        self._automaton = PieceAutomaton(pieces)
        self._cache = WordCache(
            lambda words: pa.array(map(self.best_split, words), ID_LIST_TYPE)
        )

        # It is safe to split between two characters if no piece contains their adjacent bytes.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for text in pieces for pair in pairwise(text.encode())}:
            self._may_cut[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            map(self._normalise, texts.to_pylist()), pa.large_string()
        )
        split = split_words(
            normalized, lambda data: find_split_positions(data, self._may_cut)
        )
        return split.per_text(self._cache.ids_of(split.words))

    def best_split(self, word: str) -> list[int]:
        """Return the piece ids of the best segmentation of already normalized text."""
        step = self._automaton.step
        piece_at = self._automaton.piece
        output = self._automaton.output
        texts = self._texts
        scores = self._scores
        may_follow = self._may_follow
        path_scores, last_ids, state = [0.0], [None], 0
        for end, character in enumerate(word, 1):
            state = step(state, character)
            best_score, best_id = -inf, None
            if character not in self._score_of:
                best_score = path_scores[-1] + self._unknown_score
            match = output[state] if piece_at[state] is None else state
            while match:
                piece_id = piece_at[match]
                start = end - len(texts[piece_id])
                score = path_scores[start] + scores[piece_id]
                if score > best_score and (
                    may_follow is None or may_follow(last_ids[start], piece_id)
                ):
                    best_score, best_id = score, piece_id
                match = output[match]
            path_scores.append(best_score)
            last_ids.append(best_id)
        return self._trace_back(word, last_ids)

    def _trace_back(self, word: str, last_ids: list[int | None]) -> list[int]:
        ids, end = [], len(word)
        while end:
            if (piece_id := last_ids[end]) is not None:
                ids.append(piece_id)
                end -= len(self._texts[piece_id])
                continue
            end -= 1
            if self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                ids.append(self._unknown)
        return ids[::-1]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Check whether BPE merges, best rank first, rebuild the same two pieces from their text.

        A segmentation equals the BPE output if and only if this holds for every adjacent pair.
        """
        expected = [
            self._texts[piece_id] for piece_id in (left, right) if piece_id is not None
        ]
        symbols = list("".join(expected))
        while ranks := [self._score_of.get(a + b, -inf) for a, b in pairwise(symbols)]:
            if (best_rank := max(ranks)) == -inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == expected


class PieceDecoder:
    def __init__(self, definition: bytes) -> None:
        model = SentencePieceProcessor(model_proto=definition)
        self._unknown = model.unk_id()
        self._lead = b" " if model.normalize("a").startswith(_SPACE) else b""
        self._bytes = pa.array(
            [_piece_to_bytes(model, i) for i in range(model.get_piece_size())]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._bytes)), ids, self._unknown)
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._bytes.take(ids)), b""
        )
        texts = (row.removeprefix(self._lead) for row in joined.to_pylist())
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _parse_byte_piece(piece: str) -> int:
    """Parse the byte value of a piece such as <0x0A>."""
    return int(piece[1:-1], 16)


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    if model.is_control(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    if model.is_byte(piece_id):
        return bytes([_parse_byte_piece(model.id_to_piece(piece_id))])
    return model.id_to_piece(piece_id).replace(_SPACE, " ").encode()


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, follow_merges: bool | None) -> PieceEncoder:
    """Return this Python worker's encoder, reused so its caches stay warm across tasks."""
    return PieceEncoder(definition, follow_merges)


@lru_cache(maxsize=1)
def _get_decoder(definition: bytes) -> PieceDecoder:
    return PieceDecoder(definition)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_pieces = F.size("piece_ids").cast("bigint").alias("n_pieces")
    return encode_pieces(docs).select("doc_id", "piece_ids", n_pieces, "round_trip")
