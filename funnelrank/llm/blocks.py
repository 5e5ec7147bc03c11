"""Texts inside a task: blocks of bounded size that array code works on as a whole."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from funnelrank.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    is_run_start,
)

BLOCK_BYTES = 2**20


def byte_class(members: Iterable[int]) -> bytes:
    """A set of byte values, as a translation table that maps its members to 1 and all others to 0."""
    members = set(members)
    return bytes(value in members for value in range(256))


WHITE_SPACE = b" \t\n\v\f\r"
NON_SPACE = byte_class(set(range(256)).difference(WHITE_SPACE))
UTF8_CONTINUATION = byte_class(range(0x80, 0xC0))


class Spans(NamedTuple):
    """Byte ranges of a block. Those of text ``i`` are the entries from ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """How many spans each text has."""
        return np.diff(self.offsets)


class TextBlock:
    """The UTF-8 bytes of several whole texts, end to end. Text ``i`` starts at ``offsets[i]``."""

    def __init__(self, raw: bytes, offsets: np.ndarray):
        self.raw, self.offsets = raw, offsets
        self.data = np.frombuffer(raw, np.uint8)
        self.sizes = np.diff(offsets)

    @classmethod
    def of(cls, texts: Sequence[bytes | None]) -> "TextBlock":
        """The block of some texts, of which the missing ones are empty."""
        texts = [text or b"" for text in texts]
        return cls(
            b"".join(texts),
            sizes_to_offsets(np.array([len(text) for text in texts], np.int64)),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def texts(self) -> list[bytes]:
        """The single texts."""
        bounds = self.offsets.tolist()
        return [self.raw[start:end] for start, end in zip(bounds, bounds[1:])]

    def lower(self) -> "TextBlock":
        """The block with A to Z, and no other letters, in lower case."""
        return TextBlock(self.raw.lower(), self.offsets)

    def framed(self, before: bytes, after: bytes) -> "TextBlock":
        """The block with some bytes put around every text."""
        return TextBlock.of([before + text + after for text in self.texts()])

    def matches(self, members: bytes) -> np.ndarray:
        """Whether each byte is in a ``byte_class``."""
        return np.frombuffer(self.raw.translate(members), bool)

    def runs(self, members: bytes = NON_SPACE) -> Spans:
        """The longest runs of bytes of a ``byte_class`` within each text; by default, its words."""
        inside = self.matches(members)
        continued = np.zeros(len(inside) + 1, bool)
        continued[1:-1] = inside[:-1] & inside[1:]
        continued[self.offsets] = False
        starts = np.flatnonzero(inside & ~continued[:-1])
        return Spans(
            starts,
            np.flatnonzero(inside & ~continued[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of all the bytes of each range."""
        limbs = sliding_uint64(self.raw)
        sizes = ends - starts
        hashes = mix64(
            limbs[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        span = long[sizes_to_segment_ids(further)]
        skipped = 8 * concat_ranges(1, further)
        rest = (
            limbs[starts[span] + skipped]
            & LOW_BYTE_MASKS[np.minimum(sizes[span] - skipped, 8)]
        )
        np.add.at(hashes, span, mix64(rest ^ mix64(skipped)))
        return mix64(hashes)


def window_hashes(
    hashes: np.ndarray, firsts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """A hash of each run of ``widths`` consecutive words from ``firsts``, given the hashes of the words."""
    combined = np.zeros(len(firsts), np.uint64)
    for place in range(np.max(widths, initial=0)):
        combined = np.where(
            place < widths,
            mix64(combined + hashes.take(firsts + place, mode="clip")),
            combined,
        )
    return combined


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, size: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Recut rows that are sorted by ``key`` into batches of whole groups, whose ``size`` sums to about ``limit``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        firsts = np.flatnonzero(is_run_start(rows[key].to_numpy()))
        cuts = firsts[
            is_run_start(sizes_to_offsets(rows[size].to_numpy())[firsts] // limit)
        ].tolist()
        yield from (rows[first:end] for first, end in zip(cuts, cuts[1:]))
        held = [rows[first:] for first in cuts[-1:]]
    yield from held


def split_blocks(
    texts: pa.Array, *others: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple]:
    """Cut a batch into blocks of about ``block_bytes``, each followed by its part of the ``others``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    firsts = np.flatnonzero(
        is_run_start(sizes_to_offsets(sizes)[:-1] // block_bytes)
    ).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(texts)]):
        yield TextBlock.of(texts[first:end].to_pylist()), *(
            other[first:end] for other in others
        )
    # A worker outlives its task, and would keep whatever Arrow has ever allocated in it.
    pa.default_memory_pool().release_unused()


def text_bytes(text: Column | str = "text") -> Column:
    """A text column as UTF-8 bytes."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def map_texts(
    function: Callable[..., Sequence],
    fields: str,
    text: Column | str,
    *others: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """A struct with the given ``fields``, which ``function(block, *others)`` returns as one array each."""
    schema = StructType.fromDDL(fields)
    struct = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], struct)]
        for inputs in split_blocks(*columns, block_bytes=block_bytes):
            parts.append(
                pa.StructArray.from_arrays(
                    _cast_to_schema(function(*inputs), struct), fields=list(struct)
                )
            )
        return pa.concat_arrays(parts)

    # The mark keeps the optimizer from copying the call into a filter, which would run it twice.
    return F.arrow_udf(apply, schema).asNondeterministic()(text_bytes(text), *others)


def flat_map_blocks(
    documents: DataFrame,
    function: Callable[..., Sequence],
    fields: str,
    *others: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows with the given ``fields`` that ``function(block, *others)`` returns, in any number, for each block."""
    struct = to_arrow_type(StructType.fromDDL(fields))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for inputs in split_blocks(*batch.columns, block_bytes=block_bytes):
                yield pa.record_batch(
                    _cast_to_schema(function(*inputs), struct), schema=pa.schema(struct)
                )

    return documents.select(text_bytes(), *others).mapInArrow(apply, fields)


def _cast_to_schema(columns: Sequence, struct: pa.StructType) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, struct, strict=True)
    ]
