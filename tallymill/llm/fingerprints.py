"""Document fingerprints for computing paragraph-level diffs between versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's
distinct paragraph digests. Each digest is hashed to one cell in each of three rows; a cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels their
shared digests. Peeling recovers the rest from pure (single-digest) cells: removing each recovered
digest from its other cells exposes more pure cells. If peeling fails, it is retried with wider tables.

A paragraph is a non-blank line. In text without line breaks, one edit would mask all shared content,
so each sentence of a line longer than ``LONG_LINE_BYTES`` is treated as a paragraph.

Everything is implemented as column expressions. Tables are sparse and are aggregated by sorting, so
each step costs O(n log n) for n paragraphs, regardless of width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions.evaluation import evaluate_once
from tallymill.llm.frames import doc_id, let

WIDTH = 8
# Measured in UTF-8 bytes.
LONG_LINE_BYTES = 512

_TABLE_ROWS = 3
_DOUBLINGS_PER_RETRY = 2
# The last retry has over 2**40 cells per row, far more than the paragraph count of any text.
_MAX_RETRIES = 20
_PEELING_STEPS = 32
_WHITESPACE = " \t\x0b\x0c\r"
# Latin sentence terminators require a trailing space; CJK terminators do not.
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def paragraph_digests(text: Column) -> Column:
    """Return the distinct positive digests of a text's whitespace-trimmed paragraphs."""
    lines = _non_blank_lines(coalesce(text.cast("string"), lit("")))
    paragraphs = flatten(transform(lines, _split_long_line))
    digests = transform(
        paragraphs, lambda paragraph: shiftrightunsigned(xxhash64(paragraph), 2) + 1
    )
    return array_distinct(digests)


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """Build a struct of the IBLT ``table`` (``width`` cells per row) and the ``digests`` for retries."""

    def build_sketch(bound_digests: Column) -> Column:
        return struct(
            _table(bound_digests, lit(width)).alias("table"),
            bound_digests.alias("digests"),
        )

    return let(digests, build_sketch)


def fingerprint(sketched: Column) -> Column:
    """Serialize a sketch as bounded-length text: digest count, then ``place:count:xor:check`` per cell."""

    def format_cell(cell: Column) -> Column:
        return concat_ws(
            ":", *(F.hex(cell[field]) for field in ("place", "count", "xor", "check"))
        )

    cells = transform(sketched["table"], format_cell)
    return lower(concat_ws(" ", F.hex(size(sketched["digests"])), cells))


def sketch_difference(left: Column, right: Column, width: int = WIDTH) -> Column:
    """Decode the symmetric difference between two sketches of the given ``width``.

    ``removed`` and ``added`` are the digests found only in the left and right text, respectively.
    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    ``retries`` is the number of times the tables had to be widened.
    """

    def try_decode(state: Column, retry: Column) -> Column:
        doublings = retry * _DOUBLINGS_PER_RETRY
        row_width = call_function("shiftleft", lit(width).cast("long"), doublings)

        def get_table(side: Column) -> Column:
            return when(retry == 0, side["table"]).otherwise(
                _table(side["digests"], row_width)
            )

        # Peeling recovers at most one digest per cell, so the digest counts alone can rule out a width.
        too_narrow = (
            F.abs(size(left["digests"]) - size(right["digests"]))
            > row_width * _TABLE_ROWS
        )
        decoded = _peel(
            _sum_cells(
                concat(get_table(left), transform(get_table(right), _negate_cell))
            ),
            row_width,
        )
        next_state = struct(decoded.alias("found"), retry.alias("retries"))
        return when(state["found"].isNotNull() | too_narrow, state).otherwise(
            next_state
        )

    def build_result(state: Column) -> Column:
        changed = state["found"]
        num_paragraphs = size(left["digests"]) + size(right["digests"])
        similarity = try_divide(
            num_paragraphs - size(changed), num_paragraphs + size(changed)
        )
        added = transform(
            F.filter(changed, lambda digest: digest < 0), lambda digest: -digest
        )
        return struct(
            sort_array(F.filter(changed, lambda digest: digest > 0)).alias("removed"),
            sort_array(added).alias("added"),
            when(num_paragraphs == 0, 1.0).otherwise(similarity).alias("likeness"),
            state["retries"].alias("retries"),
        )

    initial_state = struct(
        lit(None).cast("array<long>").alias("found"), lit(0).alias("retries")
    )
    return aggregate(
        sequence(lit(0), lit(_MAX_RETRIES)), initial_state, try_decode, build_result
    )


def fingerprint_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row.

    Texts with the same set of paragraphs have the same fingerprint. A null, empty or blank text
    has the fingerprint ``0``.
    """
    doc_sketch = sketch(paragraph_digests(col("text")), width)
    return docs.select(doc_id(), let(doc_sketch, fingerprint).alias("fingerprint"))


def compare_versions(
    df: DataFrame, base_col: str, *version_cols: str, width: int = WIDTH
) -> DataFrame:
    """Compare the text column ``base_col`` with each of ``version_cols`` in the same row.

    Adds ``<name>_fingerprint`` for each of these columns and ``<name>_difference`` (see
    :func:`sketch_difference`) for each version, replacing existing columns with those names. Null
    texts are treated as empty, and rows are processed independently.
    """

    def compare_sketches(sketches: Column) -> Column:
        others = F.slice(sketches, 2, len(version_cols))
        return struct(
            transform(sketches, lambda doc_sketch: fingerprint(doc_sketch)).alias(
                "fingerprints"
            ),
            transform(
                others, lambda other: sketch_difference(sketches[0], other, width)
            ).alias("gaps"),
        )

    text_cols = (base_col, *version_cols)
    sketches = transform(
        array(*text_cols), lambda text: sketch(paragraph_digests(text), width)
    )
    # Stage the result in a column that the last step overwrites, so no other column is affected.
    result = col(f"{base_col}_fingerprint")
    output_cols = {
        f"{name}_fingerprint": result["fingerprints"][idx]
        for idx, name in enumerate(text_cols)
    }
    output_cols |= {
        f"{name}_difference": result["gaps"][idx]
        for idx, name in enumerate(version_cols)
    }
    compared_df = df.withColumn(
        f"{base_col}_fingerprint", evaluate_once(let(sketches, compare_sketches))
    )
    return compared_df.withColumns(output_cols)


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, width: int = WIDTH
) -> DataFrame:
    """Return ``doc_id`` and the :func:`sketch_difference` fields for each id in two corpus snapshots.

    No text is shuffled. Null texts and documents missing from one snapshot are treated as empty.
    Null ids are grouped together. If a snapshot has duplicate ids, the row with the greatest digest
    array is compared, and the others are dropped map-side before the shuffle.
    """

    def select_digests(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(doc_id(), paragraph_digests(col("text")).alias(name))

    def build_sketch(digests: Column) -> Column:
        return sketch(coalesce(digests, array().cast("array<long>")), width)

    union_df = select_digests(old_df, "old").unionByName(
        select_digests(new_df, "new"), allowMissingColumns=True
    )
    paired_df = union_df.groupBy("doc_id").agg(
        array(F.max("old"), F.max("new")).alias("versions")
    )
    diff = let(
        transform("versions", build_sketch),
        lambda pair: sketch_difference(pair[0], pair[1], width),
    )
    return paired_df.select("doc_id", evaluate_once(diff).alias("gap")).select(
        "doc_id", "gap.*"
    )


def _non_blank_lines(text: Column) -> Column:
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    return array_remove(trimmed, "")


def _split_long_line(line: Column) -> Column:
    delimited = line
    for terminator in _SENTENCE_ENDS:
        delimited = replace(delimited, lit(terminator), lit(f"{terminator}\n"))
    return when(
        octet_length(line) > LONG_LINE_BYTES, _non_blank_lines(delimited)
    ).otherwise(array(line))


def _cell(position: Column, count: Column, xor: Column, checksum: Column) -> Column:
    fields = {"place": position, "count": count, "xor": xor, "check": checksum}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _negate_cell(cell: Column) -> Column:
    return _cell(cell["place"], -cell["count"], cell["xor"], cell["check"])


def _cell_entries(digests: Column, width: Column) -> Column:
    """Build the three cell entries for each digest. A negated digest represents a deletion."""

    def build_entries(signed_digest: Column) -> Column:
        digest = F.abs(signed_digest)
        count = when(signed_digest > 0, 1).otherwise(-1)
        buckets = [
            pmod(xxhash64(digest, lit(row)), width) for row in range(_TABLE_ROWS)
        ]
        positions = (row * width + bucket for row, bucket in enumerate(buckets))
        return array(
            *(
                _cell(position, count, digest, xxhash64(digest))
                for position in positions
            )
        )

    return flatten(transform(digests, build_entries))


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells(_cell_entries(digests, width))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell position and drop cells that cancel out."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        xor, checksum = (
            acc[field].bitwiseXOR(entry[field]) for field in ("xor", "check")
        )
        return _cell(acc["place"], acc["count"] + entry["count"], xor, checksum)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, idx: Column) -> Column:
            return when(
                entry["place"] == get(sorted_entries, idx - 1)["place"], -1
            ).otherwise(idx)

        def sum_runs(run_starts: Column) -> Column:
            def sum_run(start: Column, idx: Column) -> Column:
                stop = coalesce(get(run_starts, idx + 1), size(sorted_entries))
                return aggregate(
                    F.slice(sorted_entries, start + 2, stop - start - 1),
                    sorted_entries[start],
                    merge_entry,
                )

            return transform(run_starts, sum_run)

        return let(
            F.filter(transform(sorted_entries, mark_run_start), lambda idx: idx >= 0),
            sum_runs,
        )

    cells = let(sort_array(entries), aggregate_sorted)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["check"] != 0))


def _peel(table: Column, width: Column) -> Column:
    """Decode an IBLT into its digests, negating subtracted ones. Return null if peeling fails."""

    def make_state(cells: Column, decoded: Column, is_done: Column) -> Column:
        return struct(
            cells.alias("cells"), decoded.alias("found"), is_done.alias("is_done")
        )

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell["check"] == xxhash64(cell["xor"]))

    def peel_step(state: Column, _: Column) -> Column:
        def remove_digests(recovered: Column) -> Column:
            removals = _cell_entries(
                transform(recovered, lambda digest: -digest), width
            )
            cells = _sum_cells(concat(state["cells"], removals))
            next_state = make_state(
                cells, concat(state["found"], recovered), lit(False)
            )
            done_state = make_state(state["cells"], state["found"], lit(True))
            return when(size(recovered) > 0, next_state).otherwise(done_state)

        pure_cells = F.filter(state["cells"], is_pure)
        recovered = array_distinct(
            transform(pure_cells, lambda cell: cell["count"] * cell["xor"])
        )
        return when(state["is_done"], state).otherwise(let(recovered, remove_digests))

    def finalize(state: Column) -> Column:
        return when(size(state["cells"]) == 0, state["found"])

    initial_state = make_state(table, array().cast("array<long>"), lit(False))
    steps = sequence(lit(1), lit(_PEELING_STEPS))
    return aggregate(steps, initial_state, peel_step, finalize)
