"""Batch text tokenization using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from funnelrank.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    segment_sum,
)
from funnelrank.llm.blocks import TextBlock, byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORDS_PER_CALL = 256

# Longer words fall back to ``tokenizers``, whose merge algorithm does not slow down on long inputs.
MAX_PLAIN_WORD_BYTES = 64

# Byte-level BPE pre-tokenization regex for single-spaced text. Whitespace runs would need a slow lookahead.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"""

# Printable bytes, which map to themselves in a byte-level vocabulary.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Bytes that never start a whitespace character: visible ASCII and all UTF-8 lead bytes except those used by
# Unicode spaces.
_NEVER_SPACE = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)}

# Bytes of visible ASCII and accented Latin letters, whose character classes are stable across Unicode versions.
_LATIN = {*range(0x21, 0x7F), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5}

_SPACE_OR_LINE_FEED = byte_class(b" \n")


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class TokenizerFile:
    """The contents of a tokenizer file. Cheap to serialize, as the encoder is built lazily where it is used."""

    def __init__(self, path: str):
        self.content = Path(path).read_text("utf-8")
        self._encoder: TextEncoder | None = None

    def id_count(self) -> int:
        """Return the highest token id plus one."""
        config = json.loads(self.content)
        return max(
            [
                len(config["model"]["vocab"]),
                *(token["id"] + 1 for token in config["added_tokens"]),
            ]
        )

    def encoder(self) -> "TextEncoder":
        """Return the encoder, building it once per process."""
        self._encoder = self._encoder or TextEncoder(self.content)
        return self._encoder


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Byte-level BPE never merges across the space or line feed before a word, so texts are split there and each
    distinct word in a block is encoded only once. Plain Latin words use ``tiktoken`` with the same merges, and all
    other words fall back to ``tokenizers``. Other tokenizer types encode whole texts.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(self.tokenizer.to_str())
        self._merger = None
        if _is_plain_byte_level_bpe(config):
            added_tokens = {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            ranks = _build_merge_ranks(config["model"])
            self._merger = tiktoken.Encoding(
                "", pat_str=PLAIN_SPLIT, mergeable_ranks=ranks, special_tokens={}
            )
            self._word_openers = byte_class(
                _NEVER_SPACE - {token[0] for token in added_tokens}
            )
            self._plain_bytes = byte_class(
                _LATIN - {token[0] for token in added_tokens}
            )
            self._token_bytes = np.zeros(
                max(*ranks.values(), *added_tokens.values()) + 1, np.int64
            )
            for token, token_id in (*ranks.items(), *added_tokens.items()):
                self._token_bytes[token_id] = len(token)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Texts must be valid UTF-8."""
        if self._merger is None:
            return _encode_each(block.texts(), self._by_tokenizer)
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[:-2] = (
            block.matches(_SPACE_OR_LINE_FEED)[:-1]
            & block.matches(self._word_openers)[1:]
        )
        is_boundary[block.offsets - 1] = False
        is_boundary[block.offsets] = True
        # A trailing period or comma never merges with the preceding letter; splitting it off gives fewer distinct words.
        punctuation = np.flatnonzero(
            ((block.data == ord(".")) | (block.data == ord(","))) & is_boundary[1:]
        )
        is_boundary[
            punctuation[block.data[punctuation - 1] - np.uint8(ord("a")) < 26]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(boundaries, block.data).dictionary_encode()
        ids, starts, counts = self._encode_chunks(chunks.dictionary)
        starts, counts = (
            values.take(chunks.indices.to_numpy()) for values in (starts, counts)
        )
        return ids.take(concat_ranges(starts, counts)), segment_sum(
            counts, np.searchsorted(boundaries, block.offsets)
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct chunks and return the token ids with each chunk's start offset and token count."""
        block = _chunks_to_block(chunks)
        starts = block.offsets[:-1]
        second_offsets = block.offsets[:-1] + (block.sizes > 1)
        is_word = (
            block.matches(_SPACE_OR_LINE_FEED)[starts]
            & block.matches(self._word_openers)[second_offsets]
        )
        allowed = block.matches(self._plain_bytes).copy()
        allowed[starts] = is_word
        is_plain = np.logical_and.reduceat(allowed, starts) & (
            block.sizes <= MAX_PLAIN_WORD_BYTES
        )
        plain, fallback, unprefixed = (
            np.flatnonzero(mask) for mask in (is_plain, is_word & ~is_plain, ~is_word)
        )
        encoded = (
            self._encode_words(chunks.take(plain), self._merger.encode_to_numpy),
            self._encode_words(chunks.take(fallback), self._by_tokenizer),
            # A text's first chunk has no leading space, so batching would merge it with the previous word.
            _encode_each(chunks.take(unprefixed).to_pylist(), self._by_tokenizer),
        )
        ids, counts = map(np.concatenate, zip(*encoded))
        inverse_order = np.argsort(
            np.concatenate([plain, fallback, unprefixed]), kind="stable"
        )
        return ids, sizes_to_offsets(counts)[inverse_order], counts[inverse_order]

    def _encode_words(
        self, words: pa.Array, encode: Callable[[str], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches and recover the word boundaries from the token byte lengths."""
        block = _chunks_to_block(words)
        batches = TextBlock(
            block.raw, np.append(block.offsets[:-1:WORDS_PER_CALL], len(block.raw))
        )
        ids, _ = _encode_each(batches.texts(), encode)
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), block.offsets)
        )

    def _by_tokenizer(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _chunks_to_block(chunks: pa.Array) -> TextBlock:
    raw = pc.binary_join(pa.ListArray.from_arrays([0, len(chunks)], chunks), b"")[
        0
    ].as_py()
    return TextBlock(raw, sizes_to_offsets(pc.binary_length(chunks).to_numpy()))


def _encode_each(
    texts: list[bytes], encode: Callable[[str], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [encode(text.decode()) for text in texts]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.array(
        [len(text_ids) for text_ids in ids], np.int64
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check that text reaches the standard split unmodified, no added token spans words, and ids are in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if config["normalizer"] or (pre_tokenizer.get("type"), model["type"]) != (
        "ByteLevel",
        "BPE",
    ):
        return False
    merged_ids = [model["vocab"].get("".join(pair), -1) for pair in model["merges"]]
    return (
        pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and merged_ids == list(range(256, 256 + len(merged_ids)))
        and not any(
            token["content"].strip(".,") != token["content"]
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int]:
    """Map each byte and merged token to its id. The vocabulary stores non-printable bytes as U+0100 onwards."""
    non_printable = sorted(set(range(256)).difference(_VISIBLE))
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in tokens
    }
