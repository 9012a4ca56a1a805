"""Repairs the turn order of conversations at the least cost.

A sound conversation has an optional system turn, then one or more rounds of a
user turn and an assistant turn; an empty one is sound too. Turns can be kept,
given the other role, deleted or inserted, each at a cost. The cheapest repair
is found as a lightest derivation: an item says that a stretch of turns leads
from one state of the pattern to another, and two neighbouring stretches that
meet in a state derive the stretch of both. An agenda pops items by cost, then
length, then audit text. A derived item is never lighter than those it comes
from, so an item is final once popped, and so is the repair once the whole
conversation is popped.

Conversations are cut into blocks of turns that are solved on their own, so a
very long one is spread over tasks; its blocks are then joined like stretches.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from streamtally.llm.text_hashes import BATCH_ROWS, map_texts
from streamtally.session import scratch_path

BLOCK_TURNS = 256
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\f\r"

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = START, ASSISTANT
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FIRST_LETTERS = "sua-"
SOUND, SHORTENED, BLANK, DUPLICATE = range(4)
LEGAL_PAIRS = {"su", "ua", "au"}

#: (from state, to state) -> (cost, audit), the lightest way through a stretch of turns.
Ways = dict[tuple[int, int], tuple[int, str]]


def _lightest(found: Iterator[tuple[int, int, int, str]]) -> Ways:
    ways: Ways = {}
    for entry, leave, cost, audit in found:
        if (entry, leave) not in ways or (cost, audit) < ways[entry, leave]:
            ways[entry, leave] = cost, audit
    return ways


def _inserts(state: int) -> Iterator[tuple[int, int, str]]:
    """States reached from ``state`` by up to two inserted turns; more only go round in circles."""
    reached = [(state, 0, "")]
    for _ in range(3):
        yield from reached
        reached = [(STEPS[now, letter], cost + INSERT, audit + "I")
                   for now, cost, audit in reached for letter in "ua" if (now, letter) in STEPS]


@lru_cache(maxsize=None)
def turn_ways(code: str) -> Ways:
    """The ways past one turn: inserted turns before it, then an edit of the turn itself.

    ``code`` is a hexadecimal digit, four times the place of the role's first letter
    in ``FIRST_LETTERS`` plus the fault. '.' stands for the end of the conversation.
    """
    def found():
        for entry in range(4):
            for state, cost, audit in _inserts(entry):
                if code == ".":
                    yield entry, state, cost, audit
                    continue
                letter, fault = FIRST_LETTERS[int(code, 16) // 4], int(code, 16) % 4
                yield entry, state, cost + DELETE, audit + "D"
                if fault in (BLANK, DUPLICATE):
                    continue
                extra = TRUNCATED if fault == SHORTENED else 0
                if (state, letter) in STEPS:
                    yield entry, STEPS[state, letter], cost + extra, audit + "K"
                for role in "ua":
                    if (state, role) in STEPS:
                        yield entry, STEPS[state, role], cost + extra + RELABEL, audit + "R"
    return _lightest(found())


def lightest_ways(parts: Sequence[Ways], whole: bool) -> Ways:
    """The lightest ways through neighbouring stretches of turns, by an agenda.

    Stretches are joined in pairs, and pairs in pairs again, so that audit texts are
    copied once for each doubling. Items are compared by cost, then by number of
    parts, then by audit: joining makes each of them greater or, for equal costs,
    the number of parts, so items are popped in the order of their final values.
    With ``whole``, only the way from the start to a sound end is sought, and the
    agenda stops there.
    """
    parents, spans = {}, [(i, i + 1) for i in range(len(parts))]
    while len(spans) > 1:
        joined = []
        for left, right in zip(spans[::2], spans[1::2]):
            both = left[0], right[1]
            parents[left], parents[right] = (both, right, True), (both, left, False)
            joined.append(both)
        spans = joined + spans[len(joined) * 2:]
    agenda = [(cost, 1, audit, (i, i + 1), entry, leave) for i, ways in enumerate(parts)
              for (entry, leave), (cost, audit) in ways.items() if i or not whole or entry == START]
    heapify(agenda)
    final: dict[tuple[int, int], Ways] = defaultdict(dict)
    while agenda:
        cost, size, audit, span, entry, leave = heappop(agenda)
        if (entry, leave) in final[span]:
            continue
        final[span][entry, leave] = cost, audit
        if span not in parents:
            if whole and leave in ENDS:
                break
            continue
        both, other, is_left = parents[span]
        size = both[1] - both[0]
        for (start, end), (more, text) in final[other].items():
            if is_left and start == leave and (entry, end) not in final[both]:
                heappush(agenda, (cost + more, size, audit + text, both, entry, end))
            elif not is_left and end == entry and (start, leave) not in final[both]:
                heappush(agenda, (cost + more, size, text + audit, both, start, leave))
    return final[0, len(parts)]


@lru_cache(maxsize=50_000)
def block_ways(codes: str) -> list[tuple[int, int, int, str]]:
    """The lightest ways through a block of turns, as from state, to state, cost and audit."""
    return [(*states, *way) for states, way in lightest_ways([turn_ways(code) for code in codes], False).items()]


def cheapest_repair(blocks: Sequence[Sequence[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, from the ways through its blocks."""
    parts = [{(entry, leave): (cost, audit) for entry, leave, cost, audit in block} for block in blocks]
    ways = lightest_ways([*parts, turn_ways(".")], True)
    return min(way for (_, leave), way in ways.items() if leave in ENDS)


def _text_key(*columns: Column) -> Column:
    return F.md5(F.to_json(F.struct(*[c.cast("string").alias(f"c{i}") for i, c in enumerate(columns)])))


def marked_turns(turns: DataFrame) -> DataFrame:
    """Narrow rows conv, turn, role, key and code; ``turns`` has conv, turn, role and text.

    A text seen before in the same role is told from the first turn that has it;
    only keys that occur again are looked up.
    """
    starts = F.col("role").startswith
    letter = F.when(starts("s"), 0).when(starts("u"), 1).when(starts("a"), 2).otherwise(3)
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(SHORTENED)
    narrow = turns.select("conv", "turn", "role", _text_key(F.col("role"), F.col("text")).alias("key"),
                          _text_key(F.col("conv"), F.col("role"), F.col("text")).alias("own"),
                          letter.alias("letter"), fault.alias("fault"))
    order = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = narrow.groupBy(F.col("own").alias("_own")).agg(
        F.min(order)["turn"].alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    joined = narrow.join(again, F.col("own") == F.col("_own"), "left")
    later = F.col("_own").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first"))
    return joined.select("conv", "turn", "role", "key", "letter", F.when(
        later & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")).alias("fault"))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of a conversation: its turn codes in order, and what counts need of its turns."""
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    rows = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "key", "letter",
        "fault")))
    grouped = marked_turns(turns).groupBy("conv", block.alias("block")).agg(
        rows.alias("rows"), F.min("turn").alias("first"), F.max("turn").alias("last"))

    def code(row: Column, i: Column) -> Column:
        # Copies of one turn lie side by side; all but the first are duplicates.
        copy = (i > 0) & (F.get("rows", i - 1)["turn"] == row["turn"]) & (F.get("rows", i - 1)["key"] == row["key"])
        fault = F.when(copy & (row["fault"] != BLANK), DUPLICATE).otherwise(row["fault"])
        return F.lower(F.hex((row["letter"] * 4 + fault).cast("long")))

    numbers = F.size(F.array_distinct(F.transform(F.filter("rows", lambda r: r["known"]), lambda r: r["turn"])))
    return grouped.select("conv", "block", "first", "last", numbers.cast("long").alias("numbers"),
                          F.array_join(F.transform("rows", code), "").alias("codes"))


WAYS = "array<struct<entry:int,leave:int,cost:long,audit:string>>"
REPAIR_FIELDS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _illegal_pairs(codes: str) -> int:
    letters = "".join(FIRST_LETTERS[int(code, 16) // 4] for code in codes)
    return sum(a + b not in LEGAL_PAIRS for a, b in zip(letters, letters[1:]))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation; ``turns`` as for ``marked_turns``."""
    kind = turns.schema["conv"].dataType.simpleString()
    ways_type = pa.list_(pa.struct({"entry": pa.int32(), "leave": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes").to_pylist()
            ways = [[dict(zip(("entry", "leave", "cost", "audit"), way)) for way in block_ways(c)] for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, ways_type)],
                                             names=[*batch.schema.names, "ways"])

    blocks = turn_blocks(turns)
    schema = f"conv {kind}, block long, first long, last long, numbers long, codes string, ways {WAYS}"
    parts = blocks.mapInArrow(solved, schema)
    faults = {name: F.length("codes") - F.length(F.translate("codes", digits, "")) for name, digits in (
        ("blank", "26ae"), ("duplicate", "37bf"), ("truncated", "159d"))}
    whole = parts.groupBy("conv").agg(
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(count.cast("long")).alias(name) for name, count in faults.items()],
        F.array_sort(F.collect_list(F.struct(F.coalesce("block", F.lit(-2 ** 63)).alias("block"),
                                             F.col("block").isNotNull().alias("known"), "codes", "ways"))).alias("parts"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            illegal, repairs = [], []
            for parts in batch.column("parts").to_pylist():
                illegal.append(_illegal_pairs("".join(part["codes"] for part in parts)))
                repairs.append(cheapest_repair([[tuple(way.values()) for way in part["ways"]] for part in parts]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(illegal, pa.int64()), pa.array([cost for cost, _ in repairs], pa.int64()),
                 pa.array([audit for _, audit in repairs], pa.string())],
                names=[*batch.schema.names[:5], "illegal", "cost", "audit"])

    return whole.mapInArrow(joined, f"conv {kind}, {REPAIR_FIELDS}")


def edited_turns(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that a repaired conversation has."""
    state, rows = START, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state = STEPS[state, role[0]]
        yield edit, role, text


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv, place (from 0), edit, role and text.

    Rows of a conversation follow each other in order within one partition. Each
    conversation passes through one task, turn by turn.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    types = [to_arrow_type(turns.schema["conv"].dataType), pa.int64(), pa.string(), pa.string(), pa.string()]
    none = F.lit(None)
    rows = turns.select("conv", F.lit(True).alias("is_turn"), "turn", "role", _text_key(
        F.col("role"), F.col("text")).alias("key"), "text")
    heads = repairs.select("conv", F.lit(False), none.cast("long"), none.cast("string"), none.cast("string"), "audit")
    sorted_rows = heads.union(rows).toDF("conv", "is_turn", "turn", "role", "key", "text").repartition(
        "conv").sortWithinPartitions("conv", "is_turn", "turn", "role", "key").select("conv", "is_turn", "role", "text")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[column.to_pylist() for column in batch.columns])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, size = ["conv", "place", "edit", "role", "text"], [], 0
        for conv, group in groupby(cells(batches), key=lambda row: row[0]):
            audit = next(group)[3]
            for place, turn in enumerate(edited_turns(audit, ((role, text) for _, _, role, text in group))):
                found.append((conv, place, *turn))
                size += len(turn[2]) + 100
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return map_texts(sorted_rows, repaired, f"conv {kind}, place long, edit string, role string, text string")


def digests_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Conversation and digest, from rows of conversation, place, role and text in order."""
    for conv, group in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, place, role, text in group:
            digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        yield conv, digest.hexdigest()


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, one ``role:text`` to a line; reads ``repaired_turns`` as it comes."""
    kind = repaired.schema["conv"].dataType.simpleString()
    conv_type = to_arrow_type(repaired.schema["conv"].dataType)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        digests = digests_of(rows)
        while found := list(islice(digests, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], conv_type),
                                              pa.array([d for _, d in found], pa.string())], names=["conv", "digest"])

    return map_texts(repaired.select("conv", "place", "role", "text"), digested, f"conv {kind}, digest string")


def repair_conversations(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Faults, cheapest repair and repaired digest of every conversation of ``df``.

    Returns conv, gaps (turn numbers missing between the least and the greatest),
    blank, duplicate and truncated turns (the first that holds for each turn),
    illegal (neighbouring turns whose roles do not follow each other), cost, audit
    (K for kept, R for relabelled, D for deleted, I for inserted) and
    repaired_sha256. ``repaired_turns`` gives the turns themselves.

    Turns are taken by number, null numbers first; equal numbers by role, then by
    a digest of role and text, so repeated rows lie side by side and all but one are
    duplicates. Null roles and texts read as empty, and null ``conv`` values are one
    conversation. An empty table gives no rows. Other columns take no part.
    """
    turns = df.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                      F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    path = scratch_path(df.sparkSession, "conversation-repairs")
    conversation_repairs(turns).write.parquet(path)
    repairs = df.sparkSession.read.parquet(path)
    digests = turn_digests(repaired_turns(turns, repairs)).withColumnRenamed("conv", "_conv")
    empty = F.sha2(F.lit(b""), 256)
    return repairs.join(digests, F.col("conv").eqNullSafe(F.col("_conv")), "left").drop("_conv").withColumn(
        "digest", F.coalesce("digest", empty)).withColumnsRenamed({"conv": conv, "digest": "repaired_sha256"})
