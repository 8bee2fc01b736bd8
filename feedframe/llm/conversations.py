"""Repair of conversations by weighted parsing.

A conversation is well formed when its roles read: perhaps a system turn, then user and
assistant in turns, ending with the assistant.  Turns can be kept, given the other role
(``R``), deleted (``D``) or added without text (``I``), each at a cost, and the cheapest
way is wanted.

The grammar is in Chomsky normal form.  A symbol stands for the way from one state of a
conversation to another; it becomes either two symbols that meet in a state between, or
the edit of a single turn with any turns added around it.  A cell holds the least (cost,
edits) of one symbol over one span of turns.  Since all symbols over a span can be had
from any cut of it, spans are only joined with neighbours of the same length, from the
bottom up, so the work grows with the number of turns and not with its cube.

For the same reason a conversation may be cut anywhere.  Tasks parse the runs of turns
that they hold, and the few cells of each run are joined in the end.  Texts take no part
in that: only their faults do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedframe.llm.texts import use_small_batches
from feedframe.session import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added when a turn that breaks off stays in.
TRUNCATED = 3
BLANKS = " \t\n\x0b\f\r"

# States of a conversation: nothing yet, after the system, user and assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {
    (_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER,
}
_NAMES = {"u": "user", "a": "assistant"}
_SYMBOLS = [(p, q) for p, q in product(range(4), repeat=2) if q != _START or p == q]
_SYMBOLS = [(p, q) for p, q in _SYMBOLS if q != _SYSTEM or p in (_START, _SYSTEM)]
_PLACE = {s: i for i, s in enumerate(_SYMBOLS)}
#: For every symbol the pairs of symbols that it can become.
_RULES = [
    [(_PLACE[p, r], _PLACE[r, q]) for r in range(4) if (p, r) in _PLACE and (r, q) in _PLACE] for p, q in _SYMBOLS
]

Cells = list[tuple[int, str] | None]


def _joined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together.

    Of equal costs the edits that sort first win.  None of them begins with another one,
    as that would have to add turns and so cost more; so the best parts make the best whole.
    """
    out: Cells = []
    for rules in _RULES:
        best = None
        for a, b in rules:
            x, y = left[a], right[b]
            if x is not None and y is not None:
                cost = x[0] + y[0]
                if best is None or cost <= best[0]:
                    found = (cost, x[1] + y[1])
                    if best is None or found < best:
                        best = found
        out.append(best)
    return out


def _cells(ways: dict[tuple[int, int], tuple[int, str]]) -> Cells:
    return [ways.get(s) for s in _SYMBOLS]


def _additions() -> Cells:
    """Turns added where there are none: one or two lead to every state that can follow."""
    ways = {(p, p): (0, "") for p in range(4)}
    for p in range(4):
        q = _AFTER.get((p, "u"), _ASSISTANT)
        ways[p, q] = (COSTS[INSERT], INSERT)
    one = _cells(ways)
    return _joined(one, one)


_ADDED = _additions()


def _turn(initial: str, fault: str) -> Cells:
    """Cells of a single turn."""
    ways = {(p, p): (COSTS[DELETE], DELETE) for p in range(4)}
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        for p in range(4):
            for role in "ua":
                if (p, role) in _AFTER:
                    ways[p, _AFTER[p, role]] = (COSTS[REROLE] + more, REROLE)
            if (p, initial) in _AFTER:
                ways[p, _AFTER[p, initial]] = (COSTS[KEEP] + more, KEEP)
    return _joined(_joined(_ADDED, _cells(ways)), _ADDED)


_FAULTS = ("", "blank", "duplicate", "truncated")
_TURNS = {(i, f): _turn(i, f) for i in ("s", "u", "a", "") for f in _FAULTS}


class _Run:
    """What is known of a run of neighbouring turns of one conversation."""

    def __init__(self) -> None:
        self.spans: list[tuple[int, Cells]] = []
        self.faults = dict.fromkeys((*_FAULTS[1:], "illegal"), 0)
        self.first = self.last = None  # initials of the outer turns
        self.low = self.high = None
        self.numbers = 0

    def add(self, length: int, cells: Cells) -> None:
        """Join spans of the same length, like carrying in a sum."""
        while self.spans and self.spans[-1][0] <= length:
            before, left = self.spans.pop()
            length, cells = length + before, _joined(left, cells)
        self.spans.append((length, cells))

    def follow(self, first: str, last: str, low: int | None, high: int | None, numbers: int) -> None:
        if self.last is not None:
            self.faults["illegal"] += self.last + first not in ("su", "ua", "au")
        else:
            self.first = first
        self.last = last
        if low is not None:
            self.numbers += numbers - (self.high == low)
            self.low = low if self.low is None else self.low
            self.high = high

    def cells(self) -> tuple[int, Cells]:
        length, cells = self.spans[-1]
        for before, left in reversed(self.spans[:-1]):
            length, cells = length + before, _joined(left, cells)
        return length, cells


_COUNTS = "blank long, duplicate long, truncated long, illegal long"
_RUN = (
    f"at struct<known: boolean, turn: long>, {_COUNTS}, first string, last string, low long, high long, "
    "numbers long, length long, costs array<long>, edits array<string>"
)
_REPORT = f"gaps long, {_COUNTS}, cost long, audit string"


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    return to_arrow_type(df.schema[column].dataType)


_LONGS = [pa.field(x, pa.int64()) for x in ("blank", "duplicate", "truncated", "illegal")]


def _parse_runs(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns of a conversation in a sorted partition."""
    at = pa.struct([("known", pa.bool_()), ("turn", pa.int64())])
    schema = pa.schema([
        pa.field("conv", id_type), pa.field("at", at), *_LONGS, pa.field("first", pa.string()), pa.field("last", pa.string()),
        *(pa.field(x, pa.int64()) for x in ("low", "high", "numbers", "length")),
        pa.field("costs", pa.list_(pa.int64())), pa.field("edits", pa.list_(pa.string())),
    ])

    def row(conv, start, run):
        length, cells = run.cells()
        known = [c or (None, None) for c in cells]
        return (
            conv, start, *run.faults.values(), run.first, run.last, run.low, run.high, run.numbers, length,
            [c for c, _ in known], [e for _, e in known],
        )

    now, before = None, None
    for batch in batches:
        done = []
        for conv, at_, initial, fault, seen, key in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now[0] != conv:
                if now:
                    done.append(row(*now))
                now, before = (conv, at_, _Run()), None
            if fault != "blank" and (seen or before == (at_, initial, key)):
                fault = "duplicate"
            before = (at_, initial, key)
            run = now[2]
            run.add(1, _TURNS[initial if initial in ("s", "u", "a") else "", fault])
            if fault:
                run.faults[fault] += 1
            run.follow(initial, initial, at_["turn"], at_["turn"], 1)
        yield _table(done, schema)
    if now:
        yield _table([row(*now)], schema)


def _join_runs(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its runs in order."""
    schema = pa.schema([
        pa.field("conv", id_type), pa.field("gaps", pa.int64()), *_LONGS,
        pa.field("cost", pa.int64()), pa.field("audit", pa.string()),
    ])

    def row(conv, run):
        cells = run.cells()[1]
        cost, audit = min(c for c in (cells[_PLACE[_START, q]] for q in (_START, _ASSISTANT)) if c)
        gaps = 0 if run.low is None else run.high - run.low + 1 - run.numbers
        return conv, gaps, *run.faults.values(), cost, audit

    now = None
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if now is None or now[0] != r["conv"]:
                if now:
                    done.append(row(*now))
                now = (r["conv"], _Run())
            run = now[1]
            run.add(r["length"], [None if c is None else (c, e) for c, e in zip(r["costs"], r["edits"])])
            run.follow(r["first"], r["last"], r["low"], r["high"], r["numbers"])
            for fault in run.faults:
                run.faults[fault] += r[fault]
        yield _table(done, schema)
    if now:
        yield _table([row(*now)], schema)


def _turns(df: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Turns with their place: ``at`` (unnumbered ones first), then role and ``key``."""
    turn = F.col(turn_column).cast("long")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    return df.select(
        F.col(id_column).alias("conv"),
        F.struct(turn.isNotNull().alias("known"), turn.alias("turn")).alias("at"),
        role.alias("role"),
        F.xxhash64(role, text).alias("key"),
        text.alias("text"),
    )


def _fault(text: Column) -> Column:
    """Faults that a text shows by itself."""
    end = F.rtrim(text, F.lit(BLANKS))
    return F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")


def repair_plans(
    df: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Faults of every conversation of ``df`` and its cheapest repair.

    Turns are taken by number, unnumbered ones first; those with equal
    numbers in a fixed order that keeps copies together.
    Each turn counts for its first fault: ``blank`` (no text but blanks), ``duplicate``
    (role and text of an earlier turn) or ``truncated`` (the text does not end in ``.``,
    ``!`` or ``?``).  ``illegal`` counts neighbours whose roles cannot follow each other,
    and ``gaps`` the numbers missing between the least and the greatest.

    ``cost`` is that of the cheapest edits and ``audit`` their letters in order, the first
    in the alphabet among equal ones.  Blank turns and duplicates are always deleted.  Roles
    are told by their first letter; null roles and texts read as empty, and a turn whose
    role is none of the three can be deleted or given another role.
    """
    turns = _turns(df, id_column, turn_column, role_column, text_column).select(
        "conv", "at", F.substring("role", 1, 1).alias("initial"), _fault(F.col("text")).alias("fault"), "key"
    )
    id_type, conv = turns.schema["conv"].dataType.simpleString(), _arrow(turns, "conv")
    again = (
        turns.groupBy(F.col("conv").alias("in_conv"), F.col("key").alias("of_key"))
        .agg(F.min("at").alias("since"), F.max("at").alias("until"))
        .where("since < until")
    )
    same = F.col("conv").eqNullSafe(F.col("in_conv")) & (F.col("key") == F.col("of_key"))
    marked = turns.join(again, same, "left").select(
        "conv", "at", "initial", "fault", F.coalesce(F.col("at") > F.col("since"), F.lit(False)).alias("seen"), "key"
    )
    runs = (
        marked.repartitionByRange("conv", "at")
        .sortWithinPartitions("conv", "at", "initial", "key")
        .mapInArrow(lambda b: _parse_runs(b, conv), f"conv {id_type}, {_RUN}")
    )
    plans = (
        runs.repartition("conv")
        .sortWithinPartitions("conv", "at")
        .mapInArrow(lambda b: _join_runs(b, conv), f"conv {id_type}, {_REPORT}")
    )
    return plans.withColumnRenamed("conv", id_column)


def _edited(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Turns after the edits that stand ahead of each conversation."""
    schema = pa.schema([("conv", id_type), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    conv, audit, at, state, place = None, "", 0, _START, 0
    for batch in batches:
        done = []

        def put(role: str, text: str) -> None:
            nonlocal state, place
            done.append((conv, place, role, text))
            state, place = _AFTER[state, role[:1]], place + 1

        def put_added() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == INSERT:
                put(_NAMES["a" if state == _USER else "u"], "")
                at += 1

        for conv_, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            if edits is not None:
                conv, audit, at, state, place = conv_, edits, 0, _START, 0
            else:
                if audit[at] == KEEP:
                    put(role, text)
                elif audit[at] == REROLE:
                    put(_NAMES["a" if state == _USER else "u"], text)
                at += 1
            put_added()
        yield _table(done, schema)


def repaired_turns(
    df: DataFrame,
    plans: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Turns of ``df`` after the repairs in ``plans``, as ``place`` (from 0), ``role`` and ``text``.

    All turns of a conversation come from one task, one after the other and in order.  The
    task streams them, so it holds no more than the conversation's edits and a batch of
    turns.  Conversations of which nothing is left have no row.
    """
    order = ["conv", "first", "at", "initial", "key"]
    turns = _turns(df, id_column, turn_column, role_column, text_column).select(
        "conv", F.lit(1).alias("first"), "at", F.substring("role", 1, 1).alias("initial"), "key",
        F.lit(None).cast("string").alias("audit"), "role", "text",
    )
    heads = plans.select(F.col(id_column).alias("conv"), F.lit(0).alias("first"), "audit")
    id_type, conv = turns.schema["conv"].dataType.simpleString(), _arrow(turns, "conv")
    use_small_batches(df.sparkSession)
    return (
        turns.unionByName(heads, allowMissingColumns=True)
        .repartition("conv")
        .sortWithinPartitions(*order)
        .select("conv", "audit", "role", "text")
        .mapInArrow(lambda b: _edited(b, conv), f"conv {id_type}, place long, role string, text string")
        .withColumnRenamed("conv", id_column)
    )


def conversation_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of the lines ``role:text`` of every conversation in ``repaired_turns``."""
    conv = _arrow(turns, id_column)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(id_column, conv), ("sha256", pa.string())])
        now, state = None, None
        for batch in batches:
            done = []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _table(done, schema)
        if state:
            yield _table([(now, state.hexdigest())], schema)

    id_type = turns.schema[id_column].dataType.simpleString()
    return turns.select(id_column, "place", "role", "text").mapInArrow(digest, f"`{id_column}` {id_type}, sha256 string")


def conversation_repairs(df: DataFrame) -> DataFrame:
    """``repair_plans`` of ``df`` with ``repaired_sha256``, the digest of the repaired turns."""
    plans = stored(repair_plans(df), "conversations")
    digests = conversation_digests(repaired_turns(df, plans))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return plans.join(digests, "conv_id", "left").select(
        *plans.columns, F.coalesce("sha256", empty).alias("repaired_sha256")
    )
