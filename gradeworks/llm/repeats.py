"""Repeated windows of a corpus, found in buckets that share a minimiser.

A window is ``width`` consecutive units (words or bytes) of one text.  Its
minimiser is the gram of ``gram`` units in it with the smallest hash, so
equal windows have equal minimisers.  Consecutive windows with the same
minimiser travel as one byte string to the minimiser's bucket, where equal
windows meet whatever text they come from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeworks.llm.arrays import binary_array, covered, keyed, pack, sliced, spans, text_bytes, text_size, unpack_all

SLICE_BYTES = 8 << 20
PART_BYTES = 2 << 20
BUCKET_BYTES = 6 << 20
PACKED = "bucket long, runs binary"
FOUND = "doc_id long, version long, start long, windows long"
PACK_LEVEL = 6
RUN_TYPES = (np.uint32, np.int64, np.int64, np.int64, np.int64, np.int64, np.uint8)


class Units(NamedTuple):
    """Texts cut into units: unit i is ``data[at[i]:at[i + 1]]``, text d starts at unit ``first[d]``."""

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    grams: np.ndarray


def minimiser_runs(grams: np.ndarray, first: np.ndarray, width: int,
                   gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run of windows that share one."""
    size = len(grams)
    low = np.uint64(0xFFFFFFFF)
    key = (grams & ~low) | np.arange(size, dtype=np.uint64)
    reach, span = width - gram + 1, 1
    while 2 * span <= reach:
        key[:-span] = np.minimum(key[:-span], key[span:])
        span *= 2
    if reach > span:
        key[: span - reach] = np.minimum(key[: span - reach], key[reach - span:])
    has = np.diff(first) >= width
    edge = np.zeros(size + 1, np.int8)
    edge[first[:-1][has]] += 1
    edge[first[1:][has] - width + 1] -= 1
    valid = np.cumsum(edge[:-1], dtype=np.int8) > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (key[1:] != key[:-1])
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(valid, starts, dtype=np.int64) if len(starts) else starts
    return starts, counts, grams[(key[starts] & low).astype(np.int64)]


def _runs_of(table: pa.Table, cut: Callable[[np.ndarray, np.ndarray], Units], width: int,
             gram: int) -> tuple[np.ndarray, list[bytes]] | None:
    """The doc_id, version, start, windows, minimiser and size of each run in a part of a slice, and its string."""
    units = cut(*text_bytes(table.column("text")))
    if len(units.grams) < width:
        return None
    starts, counts, minimisers = minimiser_runs(units.grams, units.first, width, gram)
    text = np.searchsorted(units.first, starts, "right") - 1
    lo, hi = units.at[starts], units.at[starts + counts + width - 1]
    raw = units.data.tobytes()
    return (np.stack([table.column("doc_id").to_numpy()[text], table.column("version").to_numpy()[text],
                      starts - units.first[text], counts, minimisers.view(np.int64), hi - lo]),
            [raw[a:b] for a, b in zip(lo.tolist(), hi.tolist(), strict=True)])


def _pack_runs(table: pa.Table, cut: Callable[[np.ndarray, np.ndarray], Units], width: int, gram: int,
               buckets: int, first_stays: bool) -> pa.RecordBatch | None:
    parts = [part for piece in sliced(iter(table.to_batches()), PART_BYTES) if (part := _runs_of(piece, cut, width, gram))]
    fields = np.concatenate([runs for runs, _ in parts], axis=1) if parts else np.zeros((6, 0), np.int64)
    if not fields.size:
        return None
    strings = [string for _, own in parts for string in own]

    # Runs that repeat within the slice travel once, with the first place they have.
    order = np.lexsort(fields[2::-1])
    doc, version, begin, count, minimiser, length = fields[:, order]
    minimiser = minimiser.view(np.uint64)
    strings = [strings[i] for i in order.tolist()]
    known = pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
    _, at, which = np.unique(known, return_index=True, return_inverse=True)
    first = at[which]
    later = (doc != doc[first]) | (version != version[first]) | (begin != begin[first])
    settled = np.flatnonzero(later if first_stays else np.isin(which, which[later]))

    def packed(i: np.ndarray, data: bytes) -> bytes:
        size = length[i] if data else i[:0]
        return pack(minimiser[i].astype(np.uint32), doc[i], version[i], begin[i], count[i], size,
                    np.frombuffer(data, np.uint8), level=PACK_LEVEL)

    rows = [(-1 - int(doc[0] % 4096), packed(settled, b""))] if len(settled) else []
    bucket = minimiser[at] % np.uint64(buckets)
    at = at[np.argsort(bucket, kind="stable")]
    for own in np.split(at, np.flatnonzero(np.diff(np.sort(bucket))) + 1):
        rows.append((int(minimiser[own[0]] % np.uint64(buckets)), packed(own, b"".join([strings[i] for i in own]))))
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.binary())], ["bucket", "runs"])


def _match_runs(table: pa.Table, repeated: Callable[..., np.ndarray], every: bool) -> pa.Table:
    minimiser, doc, version, start, count, length, data = unpack_all(table.column("runs").to_pylist(), *RUN_TYPES)
    if table.column("bucket")[0].as_py() < 0:
        return pa.table({"doc_id": doc, "version": version, "start": start, "windows": count})
    _, which, uses = np.unique(minimiser, return_inverse=True, return_counts=True)
    keep = np.flatnonzero(uses[which] > 1)
    keep = keep[np.lexsort((start[keep], version[keep], doc[keep]))]
    place = np.stack([doc, version, start])[:, keep]
    keep = keep[np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))[: len(keep)]]
    runs = binary_array(data, np.append(0, np.cumsum(length))).take(pa.array(keep))
    doc, version, start, count, minimiser = (x[keep] for x in (doc, version, start, count, minimiser))

    # Runs with the same bytes repeat as a whole; only one of each goes on to single windows.
    known = runs.dictionary_encode().indices.to_numpy()
    _, first, group, uses = np.unique(known, return_index=True, return_inverse=True, return_counts=True)
    whole = np.arange(len(doc)) != first[group]
    if every:
        whole |= uses[group] > 1
    first = np.sort(first)
    _, which, uses = np.unique(minimiser[first], return_inverse=True, return_counts=True)
    first = first[uses[which] > 1]
    owner = np.repeat(first, count[first])
    hit = repeated(*_content(runs.take(pa.array(first))), count[first]) & ~whole[owner]
    offset = spans(np.zeros(len(first), np.int64), count[first])
    begin = np.flatnonzero(hit & np.append(True, ~hit[:-1] | (owner[1:] != owner[:-1]))[: len(hit)])
    lengths = np.add.reduceat(hit, begin, dtype=np.int64) if len(begin) else begin
    part = owner[begin]
    return pa.table({"doc_id": np.append(doc[whole], doc[part]), "version": np.append(version[whole], version[part]),
                     "start": np.append(start[whole], start[part] + offset[begin]),
                     "windows": np.append(count[whole], lengths)})


def _content(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, at, data = runs.buffers()
    at = np.frombuffer(at, np.int64)[: len(runs) + 1] if len(runs) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[: at[-1]] if at[-1] else np.zeros(0, np.uint8), at


def window_order(codes: np.ndarray, known: int, width: int) -> np.ndarray:
    """The rank, among all, of the ``width`` units from each position; equal content has equal rank.

    ``codes`` ranks the first ``known`` units from each position.  Each step
    doubles the length by ranking pairs of ranks.  Positions too near the end
    get ranks of no meaning.
    """
    while known < width:
        step = min(known, width - known)
        codes = codes.astype(np.int64)
        pairs = codes * (int(codes.max(initial=0)) + 1) + np.roll(codes, -step)
        codes = np.unique(pairs, return_inverse=True)[1]
        known += step
    return codes


def repeated_windows(docs: DataFrame, cut: Callable[[np.ndarray, np.ndarray], Units],
                     repeated: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                     width: int, gram: int, every: bool) -> DataFrame:
    """Runs of repeated windows as (doc_id, version, start, windows).

    With ``every`` all places of a repeated window count, otherwise all but
    the earliest by doc_id, version and start.  ``repeated`` gets distinct
    byte strings in order of place, with their numbers of windows, and says
    for each window whether it counts.

    Copies within a slice of the input are settled there, so a bucket gets a
    passage at most once from each slice, however many texts share it.
    """
    buckets = max(1, text_size(docs) // BUCKET_BYTES)

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sliced(batches, SLICE_BYTES):
            packed = _pack_runs(table, cut, width, gram, buckets, not every)
            if packed is not None:
                yield packed

    packed = keyed(docs).mapInArrow(pack_slices, PACKED)
    return packed.groupBy("bucket").applyInArrow(lambda table: _match_runs(table, repeated, every), FOUND)


def with_repeats(docs: DataFrame, found: DataFrame, rest: bool = False) -> DataFrame:
    """Each document with its runs of repeated windows in ``runs`` (null: none)."""
    runs = found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return keyed(docs, rest).join(runs, ["doc_id", "version"], "left")


def covered_units(runs: pa.ChunkedArray, first: np.ndarray, width: int) -> np.ndarray:
    """Which units of the texts lie in a repeated window."""
    runs = runs.combine_chunks()
    text = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, windows = (x.to_numpy(zero_copy_only=False) for x in runs.flatten().flatten())
    return covered(first[text] + start, windows + width - 1, int(first[-1]))
