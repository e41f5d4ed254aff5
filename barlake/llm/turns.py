"""Repairing the structure of conversations: an optional system turn, then user and assistant in turn.

The cheapest edits are found as in Hirschberg's alignment. A conversation is in one of four states (nothing yet, after a
system, user or assistant turn), so what edits cost up to some turn, and from there on, are two vectors of four numbers. They
meet in the middle of the conversation; the best crossing splits it in two, and each half is solved alike. Only
two vectors a level are held, never a table of all turns.

Turns are reduced to one letter each before that, and long conversations are cut into blocks. What a block costs between
any two states is a small table, so blocks are solved side by side once these tables have been added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.manifest import record_hash
from barlake.llm.shared import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Turns that one block holds, as a power of two.
BLOCK_BITS = 12
NEVER = 1 << 60

# One letter a turn: s, u, a or x for another role; as a capital if truncated, as a digit if it must go.
_FINE, _CUT, _GONE = "suax", "SUAX", "0123"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state that an inserted or re-roled turn leads to.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "u", _ASSISTANT: "a"}
#: What ending in each state costs, and how many turns must be added.
_END, _TAIL = (0, 2 * INSERT, INSERT, 0), (0, 2, 1, 0)


def _steps(letter: str) -> list[list[tuple[int, str, str] | None]]:
    """By state before and after a turn, the cheapest way between them: cost, audit, and the roles that appear.

    The last letter of the roles is the turn's own: k for kept, d for deleted, or its new role.
    """
    role = "suax"[(_FINE + _CUT + _GONE).index(letter) % 4]
    table = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, cost, audit, roles = start, 0, "", ""
        for _ in range(3):
            ways = [(state, DELETE, "D", "d")]
            if letter not in _GONE:
                more = TRUNCATED if letter in _CUT else 0
                ways.append((_NEXT[state], REROLE + more, "R", _ROLES[_NEXT[state]]))
                if role == _ROLES[_NEXT[state]]:
                    ways.append((_NEXT[state], KEEP + more, "K", "k"))
                if role == "s" and state == _START:
                    ways.append((_SYSTEM, KEEP + more, "K", "k"))
            for to, price, edit, own in ways:
                way = (cost + price, audit + edit, roles + own)
                table[start][to] = min(table[start][to] or way, way)
            state, cost, audit, roles = _NEXT[state], cost + INSERT, audit + "I", roles + _ROLES[_NEXT[state]]
    return table


_WAYS = {letter: _steps(letter) for letter in _FINE + _CUT + _GONE}
_COSTS = {letter: [[way[0] if way else NEVER for way in row] for row in table] for letter, table in _WAYS.items()}


def _forward(letters: str, costs: list[int]) -> list[int]:
    for letter in letters:
        table = _COSTS[letter]
        costs = [min(costs[q] + table[q][to] for q in range(4)) for to in range(4)]
    return costs


def _backward(letters: str, costs: list[int]) -> list[int]:
    for letter in reversed(letters):
        costs = [min(cost + after for cost, after in zip(row, costs)) for row in _COSTS[letter]]
    return costs


def _from(state: int) -> list[int]:
    return [0 if q == state else NEVER for q in range(4)]


def cheapest_edits(letters: str, start: int = _START, after: tuple[int, ...] = _END) -> tuple[tuple[tuple[int, str, str], ...], int]:
    """The cheapest way through the turns, one step each, and the state it ends in, where ``after`` is what follows each end state.

    Of equally cheap ways the one whose audit comes first in ASCII. Every step's audit ends with the edit of its own turn, so the audit of
    the first half decides before that of the second.
    """
    if not letters:
        return (), start
    if len(letters) == 1:
        _, way, to = min((way[0] + after[to], way[1:], to) for to, way in enumerate(_WAYS[letters][start]) if way)
        return ((_COSTS[letters][start][to], *way),), to
    middle = len(letters) // 2
    before, behind = _forward(letters[:middle], _from(start)), _backward(letters[middle:], list(after))
    least = min(map(sum, zip(before, behind)))
    crossing = tuple(b if a + b == least else NEVER for a, b in zip(before, behind))
    first, state = cheapest_edits(letters[:middle], start, crossing)
    second, end = cheapest_edits(letters[middle:], state, after)
    return first + second, end


#: Most conversations are short and many have the same letters.
_short_edits = lru_cache(100_000)(cheapest_edits)


def _with_column(rows: DataFrame, name: str, kind: str, value: Callable[..., object], *inputs: str) -> DataFrame:
    """``rows`` with a column that ``value`` makes of the inputs, row by row."""
    schema = rows.withColumn(name, F.lit(None).cast(kind)).schema

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in batches:
            made = [value(*row) for row in zip(*(batch.column(c).to_pylist() for c in inputs))]
            yield batch.append_column(name, pa.array(made, to_arrow_type(schema[name].dataType)))

    return rows.mapInArrow(added, schema)


def _in_order(blocks: DataFrame, name: str, kind: str, values: Callable[[list], list], source: str) -> DataFrame:
    """``blocks`` with a column that ``values`` makes of the ``source`` column of all blocks of a conversation, in order."""
    schema = blocks.withColumn(name, F.lit(None).cast(kind)).schema

    def added(table: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_type

        table = table.sort_by("first")
        return table.append_column(name, pa.array(values(table[source].to_pylist()), to_arrow_type(schema[name].dataType)))

    return blocks.groupBy("conv_id").applyInArrow(added, schema)


def _ends_after(tables: list[list[int]]) -> list[list[int]]:
    """For each block's costs between the states, what follows it from each state on."""
    after = [list(_END)]
    for table in reversed(tables[1:]):
        after.append([min(table[4 * q + to] + after[-1][to] for to in range(4)) for q in range(4)])
    return after[::-1]


def _starts(exits: list[list[int]]) -> list[int]:
    """The state in which each block begins, from where each block leads to."""
    starts = [_START]
    for leads in exits[:-1]:
        starts.append(leads[starts[-1]])
    return starts


def _joined_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of long conversations with the state they start in and what follows them."""
    tables = _with_column(blocks, "costs", "array<long>", lambda letters: [c for q in range(4) for c in _forward(letters, _from(q))], "letters")
    after = _in_order(tables, "after", "array<long>", _ends_after, "costs").drop("costs")
    exits = _with_column(after, "exits", "array<int>", lambda letters, end: [cheapest_edits(letters, q, tuple(end))[1] for q in range(4)], "letters", "after")
    return _in_order(exits, "start", "int", _starts, "exits").drop("exits")


def _report(letters: str, start: int, after: list[int], last: bool) -> dict:
    solve = _short_edits if len(letters) <= 32 else cheapest_edits
    steps, end = solve(letters, start, tuple(after))
    tail = _TAIL[end] if last else 0
    roles = ["suax"[(_FINE + _CUT + _GONE).index(letter) % 4] for letter in letters]
    return {
        "cost": sum(s[0] for s in steps) + tail * INSERT,
        "audit": "".join(s[1] for s in steps) + "I" * tail,
        "roles": [s[2] for s in steps],
        "tail": "ua"[2 - tail :],
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles)),
    }


_REPORT = "struct<cost: long, audit: string, roles: array<string>, tail: string, illegal: long>"


def repaired_conversations(conversations: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns: ``conv_id``, ``place``, ``role`` and ``text``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns stand by number, nulls first, then by role
    and text; a null role or text counts as empty. A turn is blank (no more than white space), else a duplicate (role and text
    came before), else truncated (ends without ``.``, ``!`` or ``?``), or fine. Blank and duplicate ones are deleted. The report counts all three, ``gaps`` in
    the numbering and ``illegal`` neighbours, and gives the ``cost`` and ``audit`` of the repair: K, R, D and I for
    kept, re-roled, deleted and inserted turns. Null is a conversation like any other. Without rows both results are empty.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", text("role"), text("text"))
    turns = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))

    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    known = F.instr(F.lit("sua"), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (known == 0), 4).otherwise(known)
    said = record_hash(F.col("role"), F.col("text"))
    narrow = turns.select("conv_id", "at", role.alias("role"), ending.alias("ending"), said.alias("said"))
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("at")) > 1
    fault = F.when(F.col("ending") == "", "blank").when(again, "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise("fine")
    letters = F.when(F.col("fault") == "fine", _FINE).when(F.col("fault") == "truncated", _CUT).otherwise(_GONE)
    judged = narrow.withColumn("fault", fault).select("conv_id", "at", "fault", F.substring(letters, F.col("role"), F.lit(1)).alias("letter"))

    found = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda t: t["letter"]), "")
    blocks = judged.groupBy("conv_id", F.shiftright("at", block_bits).alias("block")).agg(F.min("at").alias("first"), in_order.alias("letters"), *found).drop("block")
    by_block = Window.partitionBy("conv_id")
    blocks = stored(blocks.select("*", (F.max("first").over(by_block) == F.col("first")).alias("last"), F.lag("letters").over(by_block.orderBy("first")).alias("before")))
    several = ~F.col("last") | F.col("before").isNotNull()
    short = blocks.where(~several).select("*", F.array(*map(F.lit, _END)).cast("array<long>").alias("after"), F.lit(_START).alias("start"))
    ready = short.unionByName(_joined_blocks(blocks.where(several)))
    solved = stored(_with_column(ready, "report", _REPORT, _report, "letters", "start", "after", "last").select("conv_id", "first", "letters", "before", "blank", "duplicate", "truncated", "report.*"))

    # Neighbours in different blocks: the last letter of one and the first of the next.
    kind = lambda letter: F.translate(letter, _CUT + _GONE, _FINE + _FINE)
    seam = F.concat(kind(F.right("before", F.lit(1))), kind(F.left("letters", F.lit(1))))
    crossed = F.when(F.col("before").isNotNull() & ~seam.isin("su", "ua", "au"), 1).otherwise(0)
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")]
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))), lambda b: b["audit"]), "")
    reports = solved.groupBy("conv_id").agg(*sums, F.sum(F.col("illegal") + crossed).alias("illegal"), whole.alias("audit"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    reports = reports.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")

    moves = solved.select("conv_id", "first", F.posexplode("roles").alias("nth", "roles")).select((F.col("first") + F.col("nth")).alias("at"), "roles")
    name = lambda r: F.when(r == "u", "user").otherwise("assistant")
    own = F.right("roles", F.lit(1))
    put = lambda roles: F.transform(F.filter(F.split(roles, ""), lambda r: r != ""), lambda r: F.struct(name(r).alias("role"), F.lit("").alias("text")))
    kept = F.when(own != "d", F.array(F.struct(F.when(own == "k", F.col("role")).otherwise(name(own)).alias("role"), "text"))).otherwise(F.array().cast("array<struct<role: string, text: string>>"))
    inserted = put(F.expr("left(roles, length(roles) - 1)"))
    place = lambda at, nth: F.struct(at.alias("at"), nth.alias("nth")).alias("place")
    repaired = turns.join(moves, "at").select("conv_id", "at", F.posexplode(F.concat(inserted, kept)).alias("nth", "turn"))
    added = solved.where("tail <> ''").select("conv_id", (F.col("first") + F.length("letters")).alias("at"), F.posexplode(put(F.col("tail"))).alias("nth", "turn"))
    # A conversation's last place is followed by another's first, so both can share a number.
    both = repaired.unionByName(added).select("conv_id", place(F.col("at"), F.col("nth")), "turn.role", "turn.text")
    return reports, both


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's turns by ``place``, written as ``role:text`` and joined by line feeds.

    A digest needs all of a conversation in order, so its turns pass through one task, which holds a batch of them at a time.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        packed = lambda rows: pa.record_batch([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is not None and conv == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
            yield packed(done)
        if digest is not None:
            yield packed([(current, digest.hexdigest())])

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return dealt.mapInArrow(digested, turns.select("conv_id", F.lit("").alias("sha256")).schema)
