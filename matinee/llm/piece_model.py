"""Vectorized SentencePiece BPE encoding and decoding, with the vocabulary stored as flat arrays.

Encoding iterates over a single symbol array that holds all distinct words in a batch. Each
iteration finds the minimum pair rank per word, merges the leftmost best pair in every word at once,
compacts the array and ranks the new pairs. Words with no mergeable pair are removed from the array.
"""

import heapq
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.batches import lengths_to_offsets, concat_ranges

SPACE = "▁"

_CODE_POINTS = 0x110000
_NO_PAIR = 2**30
# Each iteration merges one pair per word, so the rare longer word uses a priority queue instead.
_MAX_VECTORIZED_WORD_LENGTH = 512
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")
# A model that normalizes, drops spaces or lacks byte fallback encodes one of these differently.
_VALIDATION_TEXTS = [
    "  Two  spaces,\ta tab\r\nand 1984 ",
    "ﬁancée Ａ é \U00020000\x00",
]


@dataclass(frozen=True)
class Words:
    """Variable-length symbol sequences, stored as one flat array plus their lengths."""

    symbols: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Words":
        lengths = self.lengths[indices]
        return Words(
            self.symbols[
                concat_ranges(lengths_to_offsets(self.lengths)[indices], lengths)
            ],
            lengths,
        )


class PieceModel:
    """A BPE model with byte fallback, a dummy space prefix and no text normalization.

    A symbol is either a piece id or, for an unknown character, its code point plus ``size``.
    """

    def __init__(self, path: str):
        """Load the vocabulary from a model file. Raise ``ValueError`` for unsupported models."""
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._unknown_id = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i for i in range(self.size) if not any(check(i) for check in special_checks)
        ]
        vocab = {processor.id_to_piece(i): i for i in normal_ids}

        self._index_pairs(
            vocab, np.array([processor.get_score(i) for i in range(self.size)])
        )
        self._characters = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        bigrams = {
            ord(a) * _CODE_POINTS + ord(b)
            for piece in vocab
            for a, b in pairwise(piece)
        }
        self._neighbors = np.array(sorted(bigrams))

        id_to_bytes = {
            i: piece.replace(SPACE, " ").encode() for piece, i in vocab.items()
        }
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        id_to_bytes[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        self._spellings = pa.array([id_to_bytes.get(i, b"") for i in range(self.size)])
        self._opens_word = np.zeros(self.size, bool)
        self._opens_word[
            [i for piece, i in vocab.items() if piece.startswith(SPACE)]
        ] = True

        has_multiword_pieces = any(SPACE in piece.lstrip(SPACE) for piece in vocab)
        if has_multiword_pieces or self.encode(
            pa.array(_VALIDATION_TEXTS)
        ).to_pylist() != processor.encode(_VALIDATION_TEXTS):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalization"
            )

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.Array:
        """Encode each text as token ids, optionally adding BOS and EOS. Texts must be non-null."""
        words, word_counts = _split_words(texts)
        word_dict = pc.dictionary_encode(words)
        encoded = self._encode_words(word_dict.dictionary).take(
            word_dict.indices.to_numpy()
        )
        ids = encoded.symbols
        offsets = lengths_to_offsets(encoded.lengths)[lengths_to_offsets(word_counts)]
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.begin_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text, treating null lists as empty and invalid ids as unknown."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        piece_bytes = self._spellings.take(ids)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), piece_bytes), b""
        )

        # Strip the space prefix added during encoding, which is part of the first non-empty piece.
        non_empty = np.flatnonzero(pc.binary_length(piece_bytes).to_numpy())
        has_prefix = np.append(self._opens_word[ids[non_empty]], False)
        prefix_lengths = has_prefix[np.searchsorted(non_empty, offsets[:-1])].tolist()
        texts = [
            _decode_utf8(data[start:])
            for data, start in zip(joined.to_pylist(), prefix_lengths)
        ]
        return pa.array(texts, pa.string())

    def _index_pairs(self, vocab: dict[str, int], scores: np.ndarray) -> None:
        """Build a sorted index of all mergeable piece pairs. Equal scores share a rank."""
        pairs = sorted(
            (vocab[piece[:split]] << 32 | vocab[piece[split:]], i)
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._pairs, self._merged = np.array([*pairs, (2**63 - 1, 0)]).T.copy()
        self._ranks = np.unique(-scores, return_inverse=True)[1][self._merged]

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol pair's rank and merged piece id (valid only for mergeable pairs)."""
        keys = left << 32 | right
        indices = np.searchsorted(self._pairs, keys)
        ranks = np.where(self._pairs[indices] == keys, self._ranks[indices], _NO_PAIR)
        return ranks, self._merged[indices]

    def _encode_words(self, words: pa.Array) -> Words:
        utf32_bytes = "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
        code_points[code_points == ord(" ")] = ord(SPACE)
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())

        # Split words at character bigrams that occur in no piece, since no merge can cross them.
        is_boundary = np.ones(len(code_points) + 1, bool)
        bigrams = pa.array(code_points[:-1] * _CODE_POINTS + code_points[1:])
        is_boundary[1:-1] = ~pc.is_in(bigrams, pa.array(self._neighbors)).to_numpy(
            False
        )
        is_boundary[word_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        char_dict = pc.dictionary_encode(pa.array(code_points))
        alphabet = [
            self._characters.get(c, self.size + c)
            for c in char_dict.dictionary.to_pylist()
        ]
        symbols = np.array(alphabet, np.int64)[char_dict.indices.to_numpy()]
        segments = self._spell_unknown(
            self._merge(Words(symbols, np.diff(segment_offsets)))
        )
        token_offsets = lengths_to_offsets(segments.lengths)[
            np.searchsorted(segment_offsets, word_offsets)
        ]
        return Words(segments.symbols, np.diff(token_offsets))

    def _merge(self, words: Words) -> Words:
        """Apply BPE merges to each word until no mergeable pair remains."""
        starts = lengths_to_offsets(words.lengths)[:-1]
        output = words.symbols.copy()
        output_lengths = words.lengths.copy()

        for word_idx in np.flatnonzero(words.lengths > _MAX_VECTORIZED_WORD_LENGTH):
            pieces = self._merge_by_queue(
                output[starts[word_idx] :][: words.lengths[word_idx]]
            )
            output[starts[word_idx] :][: len(pieces)], output_lengths[word_idx] = (
                pieces,
                len(pieces),
            )

        active = np.flatnonzero(words.lengths <= _MAX_VECTORIZED_WORD_LENGTH)
        symbols = words.take(active).symbols
        lengths = words.lengths[active]
        ranks, merged = self._look_up(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_PAIR
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            done = best >> 32 == _NO_PAIR

            drop_mask = np.repeat(done, lengths)
            output[concat_ranges(starts[active[done]], lengths[done])] = symbols[
                drop_mask
            ]
            output_lengths[active[done]] = lengths[done]

            positions = best[~done] & 0xFFFFFFFF
            symbols[positions] = merged[positions]
            drop_mask[positions + 1] = True
            keep_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            merged = merged[keep_indices]
            lengths = lengths[~done] - 1
            active = active[~done]

            # Only the pairs on either side of a merge have changed.
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][~done]
            changed = np.concatenate([positions - 1, positions])
            pairs = symbols[changed], symbols.take(changed + 1, mode="wrap")
            ranks[changed], merged[changed] = self._look_up(*pairs)
        return Words(output[concat_ranges(starts, output_lengths)], output_lengths)

    def _merge_by_queue(self, word: np.ndarray) -> list[int]:
        """Apply BPE merges to one long word in O(n log n), marking consumed symbols with -1."""
        symbols = [*word.tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        queue: list[tuple[int, int, int, int, int]] = []

        def enqueue_pair(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < len(word):
                pair = symbols[pos], symbols[next_pos[pos]]
                rank, merged = self._look_up(*pair)
                if rank != _NO_PAIR:
                    heapq.heappush(queue, (int(rank), pos, *pair, int(merged)))

        for pos in range(len(word)):
            enqueue_pair(pos)
        while queue:
            _, pos, left, right, merged = heapq.heappop(queue)
            if (symbols[pos], symbols[next_pos[pos]]) == (left, right):
                symbols[pos], symbols[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_unknown(self, words: Words) -> Words:
        """Apply byte fallback: replace each unknown character with the ids of its UTF-8 bytes."""
        is_unknown = words.symbols >= self.size
        code_points = words.symbols[is_unknown] - self.size
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(words.symbols, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return Words(
            ids,
            np.diff(
                lengths_to_offsets(token_counts)[lengths_to_offsets(words.lengths)]
            ),
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading spaces, and the word count of each text."""
    text_bytes = (
        pc.replace_substring(texts, SPACE, " ").cast(pa.large_binary()).to_pylist()
    )
    prefixed = [b" " + text if text else text for text in text_bytes]
    data = b"".join(prefixed)
    text_offsets = lengths_to_offsets(np.fromiter(map(len, prefixed), np.int64))
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words, np.diff(np.searchsorted(word_offsets, text_offsets))


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE.sub("�", data.decode(errors="surrogateescape"))
