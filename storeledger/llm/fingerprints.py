"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

A paragraph ends at a line break or a sentence's end. Each paragraph's hash bits are spread over 128 counters of 16 bits, four to a
64-bit number, and a text's fingerprint is the sum over its paragraphs, modulo powers of two. The order of paragraphs does not
matter, and adding or subtracting the fingerprint of a paragraph inserts or deletes it without reading the rest.
Read as a vector, the sums also tell how much two texts share.

Everything is built from DataFrame functions on one row at a time. Long texts are summed up in stretches of STRETCH paragraphs, within which
no counter can run into the next one.

Defined results: a null text counts as empty, and an empty text is one empty paragraph; texts may have any number of paragraphs, equal ones
included; rows are fingerprinted one by one, so repeated ids and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

_BREAK = r"\n|(?<=[.!?]) "
_LANES = 0x0001000100010001
#: Every other counter, and a one above each of these.
_EVEN, _CARRY = 0x0000FFFF0000FFFF, 0x0001000000010000
STRETCH = 1 << 14


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed only once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _added(a: Column, b: Column, sign: int) -> Column:
    """Four counters plus or minus four others, each modulo 2^16."""
    def half(shift: int) -> Column:
        one, other = (F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(_EVEN)) for x in (a, b))
        return (one + F.lit(_CARRY) + sign * other).bitwiseAND(F.lit(_EVEN))

    return F.shiftleft(half(16), 16).bitwiseOR(half(0))


def combined(one: Column, other: Column, sign: int = 1) -> Column:
    """The sums of two texts put together, or with sign -1 of what is left when the other's paragraphs are taken out."""
    def both(pair: Column) -> Column:
        count = F.element_at(pair.one, 1) + sign * F.element_at(pair.other, 1)
        return F.concat(F.array(count), F.zip_with(F.slice(pair.one, 2, 32), F.slice(pair.other, 2, 32), lambda a, b: _added(a, b, sign)))

    return _once(F.struct(one.alias("one"), other.alias("other")), both)


def paragraph_sums(text: Column) -> Column:
    """The fingerprint as 33 numbers: how many paragraphs there are, and the packed counters."""
    def packed(hashes: Column, shift: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_LANES)))

    def sums(hashes: Column) -> Column:
        return F.array(*(packed(hashes, shift) for shift in range(16)))

    def both(parts: Column) -> Column:
        one = _once(F.transform(parts, lambda p: F.xxhash64(p)), sums)
        return F.concat(F.array(F.size(parts).cast("long")), one, _once(F.transform(parts, lambda p: F.xxhash64(p, F.lit(1))), sums))

    def stretches(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(STRETCH))
        none = F.array_repeat(F.lit(0).cast("long"), 33).cast("array<long>")
        return F.aggregate(starts, none, lambda total, start: combined(total, _once(F.slice(parts, start, STRETCH), both)).cast("array<long>"))

    def whole(parts: Column) -> Column:
        return F.when(F.size(parts) <= STRETCH, both(parts)).otherwise(_once(parts, stretches))

    return _once(F.split(F.coalesce(text, F.lit("")), _BREAK), whole)


def as_text(sums: Column) -> Column:
    return F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _vector(sums: Column) -> Column:
    """For each counter, by how much set bits outnumber others. Counters that have passed 2^16 are read as the value nearest to an even share."""
    count = F.element_at(sums, 1)
    lanes = F.flatten(F.transform(F.slice(sums, 2, 32), lambda x: F.array(*(F.shiftrightunsigned(x, s).bitwiseAND(F.lit(0xFFFF)) for s in (0, 16, 32, 48)))))
    return F.transform(lanes, lambda x: (F.pmod(2 * x - count + F.lit(1 << 16), F.lit(1 << 17)) - F.lit(1 << 16)).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """The cosine of two fingerprints, from 0 (nothing shared) to 1; an estimate of the share of common paragraphs."""
    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    def cosine(v: Column) -> Column:
        return product(v.a, v.b) / F.sqrt(product(v.a, v.a) * product(v.b, v.b))

    value = F.coalesce(_once(F.struct(_vector(one).alias("a"), _vector(other).alias("b")), cosine), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))
