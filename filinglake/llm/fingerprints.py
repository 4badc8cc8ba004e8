"""Subtractable document fingerprints based on invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph digest is inserted into three cells of a small table. Subtracting the tables of two
versions cancels their shared paragraphs. The difference is decoded by peeling: a pure cell (one
with a single digest) yields that digest, and removing it from its other cells exposes more pure
cells (Eppstein et al., 2011). If peeling stalls, the difference exceeds the table's capacity, and
the comparison is retried with a table twice as large.

A paragraph is a non-blank line with surrounding ASCII whitespace trimmed. Repeated occurrences
within a text count as distinct paragraphs; order is ignored.
"""

import base64
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from filinglake.llm import arrays
from filinglake.llm.tasks import apply_arrow_udf
from filinglake.llm.words import to_python_list, hash_strings

# Subtables per IBLT. Each digest maps to one cell in every subtable.
NUM_SUBTABLES = 3
# Cells per stored fingerprint. Usually enough to decode a dozen differing paragraphs.
DEFAULT_CELLS = 24
# Sums wrap around on overflow.
CELL_DTYPE = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])

_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"


def fingerprint(text: Column, cells: int = DEFAULT_CELLS) -> Column:
    """Return the base64-encoded IBLT of a text. Null, empty and blank texts give an empty table."""
    return apply_arrow_udf(
        partial(_compute_fingerprints, cells=_validate_cell_count(cells)),
        "string",
        text,
    )


def paragraph_digests(text: Column) -> Column:
    """Return a text's paragraph digests in order, for locating reported differences."""
    return apply_arrow_udf(
        lambda texts: _hash_paragraphs(texts).lists(len(texts)), "array<long>", text
    )


def compare_versions(old: Column, new: Column, cells: int = DEFAULT_CELLS) -> Column:
    """Diff two texts and return a struct of `removed`, `added`, `likeness` and `cells`.

    `removed` and `added` list the digests of paragraphs found only in the old or the new text.
    `likeness` is the Jaccard similarity of their paragraphs, or 1 if neither has any.
    `cells` is the table size at which decoding succeeded. Null texts are treated as empty.
    """
    compare = partial(_compare_versions, cells=_validate_cell_count(cells))
    return apply_arrow_udf(compare, f"{_DIFF_SCHEMA}, cells long", old, new)


def compare_fingerprints(
    old: Column, new: Column, cells: int = DEFAULT_CELLS
) -> Column:
    """Compute `removed`, `added` and `likeness` from two stored fingerprints, without the texts.

    Returns null if either input is null or the difference exceeds the table's capacity. Only
    `compare_versions` can retry with a larger table.
    """
    return apply_arrow_udf(
        partial(_compare_fingerprints, cells=_validate_cell_count(cells)),
        _DIFF_SCHEMA,
        old,
        new,
    )


def _validate_cell_count(cells: int) -> int:
    if cells < NUM_SUBTABLES or cells % NUM_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {NUM_SUBTABLES}"
        )
    return cells


@dataclass(frozen=True)
class _Digests:
    """A batch of digests, as parallel arrays of row index, digest and signed count."""

    row: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def where(self, mask: np.ndarray) -> "_Digests":
        return _Digests(self.row[mask], self.digest[mask], self.sign[mask])

    def renumbered(self, row_mapping: np.ndarray) -> "_Digests":
        return _Digests(row_mapping[self.row], self.digest, self.sign)

    def lists(self, num_rows: int) -> pa.Array:
        offsets = arrays.lengths_to_offsets(np.bincount(self.row, minlength=num_rows))
        return arrays.to_list_array(
            self.digest[self.row.argsort(stable=True)].view(np.int64), offsets
        )


def _concat_digests(parts: list[_Digests]) -> _Digests:
    return _Digests(
        *map(np.concatenate, zip(*((p.row, p.digest, p.sign) for p in parts)))
    )


def _hash_paragraphs(texts: pa.Array) -> _Digests:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    row = pc.list_parent_indices(lines).to_numpy()[non_blank]
    hashes = hash_strings(
        to_python_list(trimmed.filter(non_blank).cast(pa.large_binary()))
    )
    order = np.lexsort((hashes, row))
    occurrence = np.empty_like(hashes)
    occurrence[order] = arrays.concat_ranges(
        0, np.diff(arrays.run_offsets(row[order], hashes[order]))
    )
    return _Digests(row, arrays.mix64(hashes + occurrence), np.ones(len(row), np.int32))


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return arrays.mix64(~digests).astype(np.uint32)


def _cell_indices(digests: np.ndarray, subtable: int, width: int) -> np.ndarray:
    """Hash digests to subtable cells, salted with the width so a retry breaks up collisions."""
    return (
        arrays.mix64(digests + np.uint64(width * NUM_SUBTABLES + subtable)) % width
    ).astype(int)


def _update_tables(tables: np.ndarray, items: _Digests, multiplier: int) -> None:
    """Insert (1) or delete (-1) digests in tables of shape (rows, NUM_SUBTABLES, width)."""
    cells = tables.reshape(-1)
    width = tables.shape[2]
    count = multiplier * items.sign
    digests = items.digest * count.astype(np.uint64)
    checksums = _compute_checksums(items.digest) * count.astype(np.uint32)
    for subtable in range(NUM_SUBTABLES):
        cell_idx = (items.row * NUM_SUBTABLES + subtable) * width + _cell_indices(
            items.digest, subtable, width
        )
        for field, values in zip(CELL_DTYPE.names, (digests, checksums, count)):
            np.add.at(cells[field], cell_idx, values)


def _build_tables(items: _Digests, num_rows: int, cells: int) -> np.ndarray:
    tables = np.zeros((num_rows, NUM_SUBTABLES, cells // NUM_SUBTABLES), CELL_DTYPE)
    _update_tables(tables, items, 1)
    return tables


def _subtract_and_peel(old: np.ndarray, new: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Subtract the tables and return the recovered digests and a mask of fully decoded rows.

    A cell is considered pure only if its count, checksum and index all match a single digest.
    """
    residual = np.empty_like(old)
    for field in CELL_DTYPE.names:
        residual[field] = old[field] - new[field]
    peeled, active_rows = [], np.arange(len(residual))
    while len(active_rows):
        for subtable in range(NUM_SUBTABLES):
            cells = residual[active_rows, subtable]
            row, cell_idx = np.nonzero(np.abs(cells["count"]) == 1)
            digests, checksums, sign = (
                cells[field][row, cell_idx] for field in CELL_DTYPE.names
            )
            digest = digests * sign.astype(np.uint64)
            is_pure = _compute_checksums(digest) * sign.astype(np.uint32) == checksums
            is_pure &= _cell_indices(digest, subtable, residual.shape[2]) == cell_idx
            peeled.append(_Digests(active_rows[row], digest, sign).where(is_pure))
            _update_tables(residual, peeled[-1], -1)
        active_rows = np.unique(_concat_digests(peeled[-NUM_SUBTABLES:]).row)
    is_decoded = ~residual.reshape(len(residual), -1).view(np.uint64).any(axis=1)
    recovered = _concat_digests(peeled)
    return recovered.where(is_decoded[recovered.row]), is_decoded


def _summarize_differences(
    differences: _Digests, old_counts: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    num_rows = len(old_counts)
    removed, added = (differences.where(differences.sign == sign) for sign in (1, -1))
    intersection_size = old_counts - np.bincount(removed.row, minlength=num_rows)
    union_size = old_counts + np.bincount(added.row, minlength=num_rows)
    jaccard = np.divide(
        intersection_size, union_size, out=np.ones(num_rows), where=union_size > 0
    )
    return {
        "removed": removed.lists(num_rows),
        "added": added.lists(num_rows),
        "likeness": jaccard,
    }


def _compute_fingerprints(texts: pa.Array, cells: int) -> pa.Array:
    tables = _build_tables(_hash_paragraphs(texts), len(texts), cells)
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _compare_versions(old: pa.Array, new: pa.Array, cells: int) -> pa.Array:
    versions = _hash_paragraphs(old), _hash_paragraphs(new)
    recovered = []
    required_cells = np.zeros(len(old), np.int64)
    while len(rows := np.flatnonzero(is_pending := required_cells == 0)):
        row_mapping = np.cumsum(is_pending) - 1
        pending = (
            version.where(is_pending[version.row]).renumbered(row_mapping)
            for version in versions
        )
        differences, is_decoded = _subtract_and_peel(
            *(_build_tables(version, len(rows), cells) for version in pending)
        )
        recovered.append(differences.renumbered(rows))
        required_cells[rows[is_decoded]] = cells
        cells *= 2
    old_counts = np.bincount(versions[0].row, minlength=len(old))
    return arrays.to_struct_array(
        **_summarize_differences(_concat_digests(recovered), old_counts),
        cells=required_cells,
    )


def _compare_fingerprints(old: pa.Array, new: pa.Array, cells: int) -> pa.Array:
    def parse_tables(fingerprints: pa.Array) -> np.ndarray:
        empty = bytes(cells * CELL_DTYPE.itemsize)
        decoded = [
            base64.b64decode(text) if text else empty
            for text in to_python_list(fingerprints)
        ]
        if any(len(table) != len(empty) for table in decoded):
            raise ValueError(f"not a fingerprint of {cells} cells")
        return np.frombuffer(b"".join(decoded), CELL_DTYPE).reshape(
            len(fingerprints), NUM_SUBTABLES, -1
        )

    differences, is_decoded = _subtract_and_peel(
        old_tables := parse_tables(old), parse_tables(new)
    )
    result = arrays.to_struct_array(
        **_summarize_differences(differences, old_tables["count"][:, 0].sum(axis=1))
    )
    return pc.if_else(
        pc.and_(pc.and_(old.is_valid(), new.is_valid()), is_decoded), result, None
    )
