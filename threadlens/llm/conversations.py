"""Repair of chat transcripts: the cheapest edits that make turns alternate.

A well-formed conversation is empty, or is an optional system turn followed by pairs of a user's
and an assistant's turn.  Keeping a turn costs nothing, giving it another role 3, deleting it 4 and
inserting an empty one 3.  Blank turns and repeats of an earlier one must go; a turn that breaks
off may stay for 3 more.

Spark deals conversations to tasks and sorts their turns from last to first.  Each task reads them
as one stream of Arrow batches.  What the rest of a conversation costs from each of four states is
all that is carried from turn to turn, and each turn leaves one byte: the best edit in each state.
At the first turn the way back through these bytes gives the edits in reading order.  Turns wait for
it in memory up to ``HELD_BYTES``, and beyond that in a temporary file that only the task itself
reads, so a conversation may be larger than memory.  A lost task starts again from the shuffle.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.llm.graph import with_texts

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
"""Initials of the edits; of two equally cheap ways, the one that comes first in ASCII is taken."""
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
STAY_TRUNCATED = 3

START, SYSTEM, USER, ASSISTANT = range(4)
"""What the last turn so far was."""
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
FREE = (USER, USER, ASSISTANT, USER)
"""The state that an inserted turn, or one with a new role, leads to."""
AT_END = (0, 6, 3, 0)
"""What it costs to end in each state."""
ROLES = {USER: "user", ASSISTANT: "assistant"}

HELD_BYTES = 32 << 20
_WHITE = " \t\n\x0b\x0c\r"
_OUT_ROWS = 2000


_known: dict[tuple, tuple] = {}


def _before(later: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int, int]:
    """:func:`_best_edits`, worked out once for each of the few cases that occur."""
    case = later, initial if initial in ("s", "u", "a") else "", fault
    if case not in _known:
        _known[case] = _best_edits(*case)
    return _known[case]


def _best_edits(later: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int, int]:
    """Costs before a turn, given those after it, less their minimum; that minimum; the edits.

    The edits take two bits for each state.
    """
    stay = STAY_TRUNCATED if fault == TRUNCATED else 0
    options = []
    for state in range(4):
        ways = {DELETE: COST[DELETE] + later[state]}
        if fault not in (BLANK, DUPLICATE):
            ways[REROLE] = COST[REROLE] + stay + later[FREE[state]]
            if (state, initial) in AFTER:
                ways[KEEP] = stay + later[AFTER[state, initial]]
        options.append(ways)
    costs = [min(ways.values()) for ways in options]
    for _ in range(3):  # No cheapest way inserts more than three turns in a row.
        costs = [min(cost, COST[INSERT] + costs[FREE[state]]) for state, cost in enumerate(costs)]
    edits = 0
    for state, ways in enumerate(options):
        ways[INSERT] = COST[INSERT] + costs[FREE[state]]
        edits |= min(edit for edit, cost in ways.items() if cost == costs[state]) << 2 * state
    least = min(costs)
    return tuple(cost - least for cost in costs), least, edits


class _Conversation:
    """One conversation while its turns arrive from last to first."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.costs, self.spent = AT_END, 0
        self.found = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal, self.later = 0, None
        self.turn, self.first, self.last, self.turns = None, None, None, 0
        self.blocks, self.held, self.file = [], 0, None

    def add(self, rows: pa.RecordBatch) -> None:
        edits = bytearray()
        for turn, initial, fault in zip(*(rows.column(name).to_pylist() for name in ("turn", "initial", "fault"))):
            self.costs, least, edit = _before(self.costs, initial, fault)
            self.spent += least
            edits.append(edit)
            if fault:
                self.found[fault] += 1
            if self.later is not None and initial + self.later not in ("su", "ua", "au"):
                self.illegal += 1
            self.later = initial
            if turn is not None and turn != self.turn:
                self.turns += 1
                self.first, self.last = turn, turn if self.last is None else self.last
                self.turn = turn
        block = pa.RecordBatch.from_arrays(
            [rows.column("role"), rows.column("text"), pa.array(np.frombuffer(edits, np.uint8))],
            names=["role", "text", "edits"])
        self.blocks.append(block)
        self.held += block.nbytes
        if self.held > HELD_BYTES:
            self._spill()

    def _spill(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for number, block in enumerate(self.blocks):
            if isinstance(block, pa.RecordBatch):
                self.blocks[number] = self.file.tell()
                with pa.ipc.new_stream(self.file, block.schema) as writer:
                    # A slice would take its whole batch along.
                    writer.write_batch(block.take(pa.array(range(block.num_rows))))
        self.held = 0

    def edited(self) -> Iterator[tuple[int, str | None, str | None]]:
        """Each edit with the role and text of the turn that it leaves, in reading order."""
        state = START
        while self.blocks:
            block = self.blocks.pop()
            if not isinstance(block, pa.RecordBatch):
                self.file.seek(block)
                block = pa.ipc.open_stream(self.file).read_next_batch()
            columns = [block.column(name).to_pylist() for name in ("role", "text", "edits")]
            for role, text, edits in zip(*(reversed(column) for column in columns)):
                while (edit := edits >> 2 * state & 3) == INSERT:
                    state = FREE[state]
                    yield INSERT, ROLES[state], ""
                if edit == DELETE:
                    yield DELETE, None, None
                    continue
                if edit == REROLE:
                    state = FREE[state]
                    role = ROLES[state]
                else:
                    state = AFTER[state, role[:1]]
                yield edit, role, text
        while AT_END[state]:
            state = FREE[state]
            yield INSERT, ROLES[state], ""
        if self.file is not None:
            self.file.close()

    def summary(self) -> Iterator[tuple]:
        audit, digest, joint = bytearray(), hashlib.sha256(), b""
        for edit, role, text in self.edited():
            audit += LETTERS[edit].encode()
            if edit != DELETE:
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        yield (self.conv_id, gaps, self.found[BLANK], self.found[DUPLICATE], self.found[TRUNCATED], self.illegal,
               self.spent + self.costs[START], audit.decode(), digest.hexdigest())

    def repaired(self) -> Iterator[tuple]:
        position = 0
        for edit, role, text in self.edited():
            if edit != DELETE:
                position += 1
                yield self.conv_id, position, role, text, LETTERS[edit]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        begin = 0
        for end in range(1, len(ids) + 1):
            if end < len(ids) and ids[end] == ids[begin]:
                continue
            if current is None or current.conv_id != ids[begin]:
                if current is not None:
                    yield current
                current = _Conversation(ids[begin])
            current.add(batch.slice(begin, end - begin))
            begin = end
    if current is not None:
        yield current


def _streamed(conversations: DataFrame, rows_of, columns: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.rtrim("text", F.lit(_WHITE))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(written == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.right(written, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0))
    # Finding repeats needs no other shuffle: equal turns lie within one conversation.
    turns = (with_texts(conversations).select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
             .repartition("conv_id").withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))
             .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"),
                                    F.desc(F.col("fault") == DUPLICATE)))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"conv_id {conv_id}, {columns}"))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conversation in _conversations(batches):
            for row in rows_of(conversation):
                held.append(row)
                if len(held) >= _OUT_ROWS:
                    yield _batch(held, schema)
                    held = []
        if held:
            yield _batch(held, schema)

    return turns.mapInArrow(streamed, f"conv_id {conv_id}, {columns}")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after repair: ``conv_id, position, role, text, edit``.

    ``position`` counts from 1 within a conversation; ``edit`` is ``K`` for a turn kept as it was,
    ``R`` for one with a new role and ``I`` for an inserted one.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns come in
    the order of ``turn``, nulls first, then of role and text.  A repeated row repeats an earlier
    turn, so it goes.  A null text is blank, and a null role fits nowhere.  Rows with a null
    ``conv_id`` are one conversation.  An empty table has no turns.
    """
    return _streamed(conversations, _Conversation.repaired, "position long, role string, text string, edit string")


def repair_summary(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``conversations``: its faults and its cheapest repair.

    ``gaps`` counts numbers missing between the first and last turn; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal`` neighbours whose roles do not
    follow one another.  ``audit`` lists the initials of the edits (delete, insert, keep, rerole),
    ``cost`` is their price, and ``repaired_sha256`` the digest of the repaired ``role:text`` lines.
    Odd rows are taken as in :func:`repaired_turns`.
    """
    return _streamed(conversations, _Conversation.summary,
                     "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                     "audit string, repaired_sha256 string")
