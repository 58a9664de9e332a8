"""Repair of damaged conversations by weighted interval parsing.

A good conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  The repair grammar is in Chomsky normal form: its
symbols are pairs of states (which turn the repaired text ends with before and
after a span), and a span derives ``p -> q`` when its two halves derive
``p -> r`` and ``r -> q``.  Single turns derive what keeping, renaming or
deleting them allows, closed under insertions on both sides.  Each cell keeps
the edits of least cost, and of those the first in ASCII order.

The states form a finite automaton, so every way to halve a span gives the same
cell.  One is enough: spans are combined bottom-up, doubling in length, and a
long conversation is parsed in blocks of turns by many tasks at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarmac.llm.texts import ROWS_AT_ONCE

# What the repaired turns so far end with, and where a turn of each kind leads.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
LEGAL = ("su", "ua", "au")
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

SPACE = " \t\n\v\f\r"
ENDS = (".", "!", "?")
# A task parses the turns of one conversation whose numbers share this quotient.
BLOCK_TURNS = 4096
# Spans up to this length recur so often that a worker remembers their cells.
SHORT = 16

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together."""
    found: Cells = {}
    for (before, middle), (cost, edits) in left.items():
        for after in range(4):
            rest = right.get((middle, after))
            if rest is not None:
                both = (cost + rest[0], edits + rest[1])
                if (before, after) not in found or both < found[before, after]:
                    found[before, after] = both
    return found


def closure(step: Cells) -> Cells:
    """Cells of any number of insertions; no two states are more than two insertions apart."""
    none = {(state, state): (0, "") for state in range(4)}
    return combine(none | step, none | step)


INSERTED = closure({(before, after): (INSERT, "I") for role in "ua" for before, after in LEADS[role].items()})


@lru_cache(maxsize=200_000)
def short_span(turns: str) -> Cells:
    """Cells of a short span, one character per turn (see :func:`parse`)."""
    if len(turns) > 1:
        return combine(short_span(turns[:len(turns) // 2]), short_span(turns[len(turns) // 2:]))
    own: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if turns not in "-_":
        extra = CUT_OFF if turns.isupper() else 0
        for role in "ua":
            own |= {step: (RENAME + extra, "R") for step in LEADS[role].items()}
        own |= {step: (extra, "K") for step in LEADS.get(turns.lower(), {}).items()}
    return combine(combine(INSERTED, own), INSERTED)


def join_spans(spans: list[Cells]) -> Cells:
    """Cells of consecutive spans together; an empty list stands for no turns."""
    while len(spans) > 1:
        spans = [combine(*spans[at:at + 2]) if at + 1 < len(spans) else spans[at] for at in range(0, len(spans), 2)]
    return spans[0] if spans else INSERTED


def parse(turns: str) -> Cells:
    """Cells of a span of turns, one character each.

    It is the first letter of the role, or ``x`` if that is none of s, u and a;
    upper case if the text is cut off; ``_`` if it is blank and ``-`` if the
    turn repeats an earlier one.
    """
    return join_spans([short_span(turns[at:at + SHORT]) for at in range(0, len(turns), SHORT)])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits that turn a whole conversation into a good one."""
    return min(cells[START, state] for state in COMPLETE if (START, state) in cells)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with all that their order depends on: number, then role, then the text's digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"), "turn", role.alias("role"),
                        F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


def _runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Rows of sorted batches, grouped by their first ``keys`` columns; no group is held as a whole."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[:keys])


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


LONG = pa.int64()
BLOCK = pa.schema([*((name, LONG) for name in ("conv_id", "block", "least", "most", "numbers", "blank", "duplicate",
                                                "truncated", "illegal")),
                   ("first", pa.string()), ("last", pa.string()),
                   ("steps", pa.list_(LONG)), ("costs", pa.list_(LONG)), ("edits", pa.list_(pa.string()))])
REPORT = pa.schema([*((name, LONG) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string())])
TURN = pa.schema([("conv_id", LONG), ("place", LONG), ("role", pa.string()), ("text", pa.string())])
DIGEST = pa.schema([("conv_id", LONG), ("repaired_sha256", pa.string())])


def _parse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its range of numbers, its faults, its outer roles and its cells."""
    def rows() -> Iterator[tuple]:
        for (conv_id, block), run in _runs(batches, 2):
            least = most = mark = first = last = None
            numbers, illegal, shapes = 0, 0, []
            for _, _, turn, role, digest, is_turn, shape in run:
                if not is_turn:
                    mark = (turn, role, digest)
                    continue
                # A mark stands before the first of equal turns; the others repeat it.
                shapes.append(shape if shape == "_" or mark == (turn, role, digest) else "-")
                mark = None
                if turn is not None and turn != most:
                    least, most, numbers = turn if least is None else least, turn, numbers + 1
                illegal += last is not None and last + role[:1] not in LEGAL
                last = role[:1]
                first = last if first is None else first
            turns = "".join(shapes)
            cells = parse(turns)
            yield (conv_id, block, least, most, numbers, turns.count("_"), turns.count("-"), sum(map(str.isupper, turns)), illegal,
                   first, last, [before * 4 + after for before, after in cells],
                   [cost for cost, _ in cells.values()], [edits for _, edits in cells.values()])

    return _batches(rows(), BLOCK)


def _join_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its blocks, which come in order."""
    def rows() -> Iterator[tuple]:
        for (conv_id,), run in _runs(batches, 1):
            blocks = list(run)
            least, most, numbers, blank, duplicate, truncated, illegal, first, last = zip(*(block[2:11] for block in blocks))
            known = [number for number in (*least, *most) if number is not None]
            gaps = max(known) - min(known) + 1 - sum(numbers) if known else 0
            seams = sum(before + after not in LEGAL for before, after in zip(last, first[1:]))
            cells = [{divmod(step, 4): cell for step, *cell in zip(steps, costs, edits)} for *_, steps, costs, edits in blocks]
            yield (conv_id, gaps, sum(blank), sum(duplicate), sum(truncated), sum(illegal) + seams, *cheapest(join_spans(cells)))

    return _batches(rows(), REPORT)


def inspect_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are taken by number, null first, and equal numbers by role and the
    text's digest.  A null role or text counts as empty.  Each turn counts for
    its first fault only: ``blank``, ``duplicate`` (role and text came before)
    or ``truncated`` (the text ends without a full stop, question or exclamation mark).
    ``gaps`` are numbers missing between the first and the last turn,
    ``illegal`` neighbours whose roles can't follow each other.  ``audit`` has
    one letter per edit: Keep, Rename the role, Delete or Insert an empty turn.

    The first of equal turns is found by aggregation and sent along as a mark,
    so that neither a long conversation nor a common text fills one task.
    """
    blank = F.btrim("text", F.lit(SPACE)) == ""
    letter = F.substring("role", 1, 1)
    shape = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    cut_off = ~F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).isin(*ENDS)
    rows = _ordered(turns).withColumn("shape", F.when(blank, "_").when(cut_off, F.upper(shape)).otherwise(shape)).drop("text")
    firsts = (rows.where("shape <> '_'").groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn", "block")).alias("at"))
              .select("conv_id", "at.block", "at.turn", "role", "digest", F.lit(0).alias("is_turn"), F.lit("").alias("shape")))
    order = ["conv_id", "block", "turn", "role", "digest", "is_turn"]
    blocks = (rows.select(*order[:-1], F.lit(1).alias("is_turn"), "shape").unionByName(firsts)
              .repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(_parse_blocks, from_arrow_schema(BLOCK)))
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, from_arrow_schema(REPORT))


def _apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns of each conversation; its first row brings the edits."""
    def rows() -> Iterator[tuple]:
        for (conv_id,), run in _runs(batches, 1):
            edits = iter(next(run)[-1] + " ")
            state = place = 0
            edit = next(edits)
            for *_, role, text in chain(run, [(None, None)]):
                while edit == "I" or (role is not None and edit != " "):
                    if edit != "D":
                        wanted = "assistant" if state == USER else "user"
                        kept = role if edit == "K" else wanted
                        yield conv_id, place, kept, "" if edit == "I" else text
                        state, place = LEADS[kept[0]][state], place + 1
                    done, edit = edit, next(edits)
                    if done != "I":
                        break

    return _batches(rows(), TURN)


def repair_conversations(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits in ``reports``, which come from the same turns.

    The turns of a conversation stand together and in order.  They stream
    through one task, which holds only their edits.
    """
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("is_turn"), "turn", "digest", "role", "text")
    heads = reports.select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("bigint").alias("turn"),
                           F.lit(None).cast("binary").alias("digest"), F.lit(None).cast("string").alias("role"),
                           F.col("audit").alias("text"))
    return (rows.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest").drop("is_turn", "turn", "digest")
            .mapInArrow(_apply_edits, from_arrow_schema(TURN)))


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of the ``role:text`` lines of each conversation with turns.

    Takes the rows as :func:`repair_conversations` returns them.
    """
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conv_id,), run in _runs(batches, 1):
                lines = hashlib.sha256()
                for _, place, role, text in run:
                    lines.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, lines.hexdigest()
        return _batches(rows(), DIGEST)

    return repaired.mapInArrow(digest, from_arrow_schema(DIGEST))
