"""Conversations made whole: faulty turns are found, and the cheapest edits restore the order of roles.

A turn's first fault counts: blank, duplicate (its role and text stood earlier in the conversation), or truncated (it does not end in a full
stop, exclamation mark or question mark). Blank and duplicate turns are deleted; role_grammar chooses the other edits.

One shuffle brings the turns of a conversation together in order, and a task reads them as a stream: of a conversation it holds only the
last turns whose repair is still open, so a very long one needs no more memory than a short one.

Defined results: turns are ordered by turn (nulls first), then role and text; a null role or text counts as empty, so an empty role fits nowhere;
turns without a conv_id are one conversation; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from storeledger.llm.role_grammar import Repair

#: Initials of roles that may follow each other.
FOLLOWING = ("su", "ua", "au")
TURNS = "conv_id long, place long, edit string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_ROWS = 4096


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns with their fault, those of a conversation one after the other."""
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("seen"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    return rows.withColumn("seen", seen).withColumn("fault", fault).drop("seen").sortWithinPartitions("conv_id", "turn", "role", "text", "fault")


class _Report:
    """Counts faults of one conversation and takes its repaired turns as they are settled."""

    def __init__(self, settled: Callable[[str, str, str], None] | None = None):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.before = 0, None
        self.first = self.last = None
        self.numbers = 0
        self.digest, self.started = hashlib.sha256(), False
        self.repair = Repair(settled or self._hashed)

    def _hashed(self, edit: str, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
        self.started = True

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if self.before is not None and self.before + role[:1] not in FOLLOWING:
            self.illegal += 1
        self.before = role[:1]
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self, conv_id: int | None) -> tuple:
        cost, audit = self.repair.close()
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, cost, audit, self.digest.hexdigest())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, tuple]]:
    """Each turn with its conversation and whether it is the first there."""
    before: object = batches
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.select(["conv_id", "turn", "role", "text", "fault"]).columns)):
            yield conv_id, conv_id != before, tuple(turn)
            before = conv_id


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in schema.split(",")]
    kinds = [pa.int64() if part.split()[1] == "long" else pa.string() for part in schema.split(",")]
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    for row in rows:
        held.append(row)
        if len(held) >= _ROWS:
            yield batch()
            held.clear()
    if held:
        yield batch()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns that remain or are new, in their order: conv_id, place (from 0), edit (K as it was, R with another role, I inserted), role, text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        report, current, place, settled = None, None, 0, []

        def done() -> Iterator[tuple]:
            nonlocal place
            for one in settled:
                yield (current, place, *one)
                place += 1
            settled.clear()

        for conv_id, is_first, turn in _conversations(batches):
            if is_first:
                if report:
                    report.repair.close()
                    yield from done()
                report, current, place = _Report(lambda *one: settled.append(one)), conv_id, 0
            report.add(*turn)
            yield from done()
        if report:
            report.repair.close()
            yield from done()

    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), TURNS), TURNS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its gaps in turn numbers, how many turns have each fault, how many roles may not follow the one before, the
    cost and audit of the repair, and the SHA-256 of the repaired turns as role:text, joined by line breaks.

    conversations may name conv_ids that get a row even if none of their turns are left.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        report, current = None, None
        for conv_id, is_first, turn in _conversations(batches):
            if is_first:
                if report:
                    yield report.row(current)
                report, current = _Report(), conv_id
            report.add(*turn)
        if report:
            yield report.row(current)

    out = _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), REPORT), REPORT)
    if conversations is None:
        return out
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in out.columns[1:7]]
    nothing = F.sha2(F.lit(""), 256)
    return ids.join(out, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
