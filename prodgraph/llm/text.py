"""Words, shingles and tokens of many texts at once, in numpy over Arrow buffers.

Every function works on UTF-8 bytes.  A word is a run of bytes that a table
admits, so no text is decoded and no loop runs per word.  Null texts count as
empty ones.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core

CHUNK_BYTES = 1 << 20
GROUP_UNITS = 2000
PLAIN_LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and c not in (0xAA, 0xB5, 0xBA))
KNOWN_UNITS = 1 << 18
IDS = pa.large_list(pa.uint32())
SLICE_BYTES = 8 << 20
KEPT = "_kept_text_encoder"
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)  # the splitmix64 constants


def white_space_words() -> np.ndarray:
    """The table of bytes that form words parted by ASCII white space."""
    table = np.ones(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def lower_ascii() -> np.ndarray:
    """The table that maps A-Z to a-z and every other byte to itself."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a string array: text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return bounds, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: ``(first row, offsets from 0, bytes)``.

    A text longer than ``size`` is a run of its own, never cut.
    """
    bounds, data = text_buffers(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield low, bounds[low : high + 1] - bounds[low], data[bounds[low] : bounds[high]]
        low = high


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of text each."""
    for batch in batches:
        for low, offsets, _ in chunks(batch.column(column), size):
            yield batch.slice(low, len(offsets) - 1)


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true bytes inside each text: ``(starts, ends, first run of each text)``."""
    starts, ends = member.copy(), member.copy()
    starts[1:] &= ~member[:-1]
    ends[:-1] &= ~member[1:]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[inner] = member[inner]
    inner = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[inner] = member[inner]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX[2])
    return values ^ (values >> np.uint64(31))


class RunHash:
    """64-bit hashes of byte runs, from one running sum of ``byte value * base ** position``."""

    def __init__(self, seed: int = 7):
        self.values = np.random.default_rng(seed).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = np.uint64(MIX[0] | 1)
        self.inverse = np.uint64(pow(int(self.base), -1, 2**64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, factor in (("powers", self.base), ("inverses", self.inverse)):
                table = np.full(n, factor, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words inside each text: ``(first word of each, hashes)``."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total, factor = np.zeros(count, np.uint64), MIX[0]
    for i in range(width):
        total += hashes[i : i + count] * np.uint64(factor)
        factor = factor * MIX[1] % 2**64
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + width <= last)
    return at, mix(total[at])


def text_units(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts texts where byte-level and word-level BPE always part them: ``(cuts, first unit of each text)``.

    A cut lies before a single space or around a single newline between visible
    characters, and between an ASCII letter and a full stop or comma.  Next to
    characters that may be Unicode white space nothing is cut.
    """
    padded = np.concatenate([np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)])
    odd = np.zeros(256, bool)
    odd[[0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = True  # first bytes of all white space beyond ASCII
    blank = np.zeros(256, bool)
    blank[[*range(0x21), 0x7F]] = True
    n = len(data)
    before = ~(blank[padded[2 : n + 2]] | odd[padded[1 : n + 1]] | odd[padded[:n]])
    after = ~(blank | odd)[padded[4:]]
    lone = before & after
    letter = np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    line = lone & (data == 10)
    cut = (lone & (data == 32)) | line | (letter[padded[2 : n + 2]] & ((data == 44) | (data == 46)))
    cut[1:] |= line[:-1]
    cut[offsets[:-1][offsets[:-1] < n]] = True
    cuts = np.flatnonzero(cut)
    return np.append(cuts, n), np.searchsorted(cuts, offsets)


def spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How the model behind a byte-level ``tokenizer`` spells a space and each plain letter."""
    table = {}
    for letter in PLAIN_LETTERS + " ":
        plain = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        table[ord(letter)] = "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(plain))
    return table


def unit_ids(units: pa.Array, tokenizer: Tokenizer, spelt: dict[int, str]) -> list[list[int]]:
    """The ids of each unit.  Words of plain letters go straight to the model, others through every step."""
    plain = pc.match_substring_regex(units, f"^ ?[{PLAIN_LETTERS}]+$")
    words = "\n".join(units.filter(plain).to_pylist()).translate(spelt).split("\n")
    found, model = [[]] * len(units), tokenizer.model
    plain = plain.to_numpy(zero_copy_only=False)
    for i, word in zip(np.flatnonzero(plain).tolist(), words):
        found[i] = [token.id for token in model.tokenize(word)]
    others = np.flatnonzero(~plain)
    for i, unit in zip(others.tolist(), tokenizer.encode_batch_fast(units.take(pa.array(others)).to_pylist(), add_special_tokens=False)):
        found[i] = unit.ids
    return found


class Encoder:
    """Token ids of whole texts.

    Each different unit of the texts is encoded once and its ids are copied to
    wherever it stands, which gives the ids of encoding the whole text.  Up to
    ``KNOWN_UNITS`` units are remembered from one call to the next.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.spelt = tokenizer, spelling(tokenizer)
        self.units, self.ids = pa.array([], pa.large_string()), pa.array([], IDS)

    def _look_up(self, units: pa.Array) -> pa.Array:
        """The ids of different ``units``."""
        at = pc.index_in(units, value_set=self.units)
        new = units.filter(at.is_null())
        groups = (unit_ids(new[i : i + GROUP_UNITS], self.tokenizer, self.spelt) for i in range(0, len(new), GROUP_UNITS))
        ids = pa.concat_arrays([self.ids, *(pa.array(group, IDS) for group in groups)])
        places = at.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        places[places < 0] = np.arange(len(self.units), len(ids))
        found = ids.take(pa.array(places))
        if len(ids) <= KNOWN_UNITS:
            self.units, self.ids = pa.concat_arrays([self.units, new]), ids
        else:
            self.units, self.ids = units[:KNOWN_UNITS], found[:KNOWN_UNITS]
        return found

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, uint32 ids)`` of the texts, each followed by ``end_id``."""
        bounds, data = text_buffers(texts)
        cuts, first = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for low, offsets, part in chunks(texts):
            at, owner = text_units(offsets, part)
            first.append(owner[1:] + first[-1][-1])
            cuts.append(at[:-1] + bounds[low])
        cuts, first = np.append(np.concatenate(cuts), bounds[-1]), np.concatenate(first)
        units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        known, codes = self._look_up(units.dictionary), units.indices
        sizes = known.value_lengths().to_numpy()
        ids = known.take(codes).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes.to_numpy()])])[first]
        out = np.full(len(ids) + len(texts), end_id, np.uint32)
        inner = np.ones(len(out), bool)
        bounds = ends + np.arange(len(ends))
        inner[bounds[1:] - 1] = False
        out[inner] = ids
        del units, known, codes, ids
        pa.default_memory_pool().release_unused()  # Arrow would keep the most that any call took
        return bounds, out


def encoder(model: str) -> Encoder:
    """The encoder of a tokenizer given as JSON, kept for the next tasks of the same Python worker.

    This module reaches workers by value and anew with every task.  What is to
    outlive one is therefore kept in a module that the worker itself makes.
    """
    kept = vars(sys.modules.setdefault(KEPT, types.ModuleType(KEPT)))
    if kept.get("model") != model:
        kept["model"], kept["encoder"] = model, Encoder(Tokenizer.from_str(model))
    return kept["encoder"]


def binaries(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """A binary array whose items are the bytes of ``values`` between ``bounds``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())
