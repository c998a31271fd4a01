"""Order MinHash fingerprints, sensitive to edits and to the order of passages.

A text's word k-mers are numbered by occurrence, so that repeats differ, and
hashed. The hash range is cut into slots. In each slot the k-mers with the
smallest hashes are selected; where a slot holds too few, those of the whole
text with the smallest hashes under the slot's own seed follow. The selected
k-mers are put back into text order and hashed together:
two texts agree in a slot only if they select the same k-mers in the same
order. Likeness is the share of agreeing slots. Everything is written with
Spark's own functions.

Defined cases: null and empty texts and texts without words have an empty
fingerprint; two empty ones are alike (1), an empty and another one are not
(0). A text with fewer than ``k`` words has one k-mer, the whole text, in every
slot. Equal
texts have equal fingerprints. Repeated rows each get a row. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER_WORDS, SLOT_BITS, SELECTED = 5, 6, 2
#: A k-mer packs its slot, the front of its hash and its position into one long; a text has at most so many positions.
POSITION_BITS = 31
HASH_BITS = 63 - SLOT_BITS - POSITION_BITS


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` worked out once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _numbered(kmers: Column) -> Column:
    """Hash of every k-mer hash together with how often it occurred before, in text order."""
    plain = lambda h: F.transform(h, lambda x: F.xxhash64(x, F.lit(0)))

    def repeats(h: Column) -> Column:
        places = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        ordered = F.sort_array(places)

        def runs(s: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                              lambda i: (i == 0) | (F.get(s, i - 1)["h"] != F.get(s, i)["h"]))
            return _let(starts, lambda at: F.flatten(F.transform(at, lambda b, r: F.transform(
                F.slice(s, b + 1, F.coalesce(F.get(at, r + 1), F.size(s)) - b),
                lambda x, n: F.struct(x["i"].alias("i"), F.xxhash64(x["h"], n).alias("g"))))))

        return F.transform(F.sort_array(_let(ordered, runs)), lambda x: x["g"])

    # Most texts repeat no k-mer; then all numbers are 0 and nothing needs sorting.
    return _let(kmers, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), plain(h)).otherwise(repeats(h)))


def sketch(text: Column, k: int = KMER_WORDS, selected: int = SELECTED) -> Column:
    """Array of longs, one for every slot if the text has a word: the slot's number above 32 bits of its tuple's hash."""
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    kmers = lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)])))
    slot = lambda x: F.shiftright(x, 63 - SLOT_BITS)
    low = (1 << POSITION_BITS) - 1

    def fill(g: Column, packed: Column, own: Column) -> Column:
        """The selected k-mers of every slot with too few of its own: those first, then by a hash seeded with the slot."""
        full = F.transform(F.filter(own, lambda x, i: (i >= selected - 1) & (
            slot(F.get(own, F.greatest(i - selected + 1, F.lit(0)))) == slot(x))), slot)
        thin = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit((1 << SLOT_BITS) - 1).cast("long")), full)
        rank = lambda x, s: F.when(F.shiftrightunsigned(x, 64 - SLOT_BITS) == s, x.bitwiseOR(F.lit(-1 << 63))).otherwise(
            F.shiftrightunsigned(F.xxhash64(x, s), 1))
        pick = lambda s: _let(F.transform(g, lambda x: rank(x, s)), lambda ranks: F.transform(
            F.slice(F.sort_array(ranks), 1, selected),
            lambda r: F.get(packed, F.array_position(ranks, r).cast("int") - 1)
            .bitwiseAND(F.lit((1 << 63 - SLOT_BITS) - 1)).bitwiseOR(F.shiftleft(s, 63 - SLOT_BITS))))
        return F.flatten(F.transform(thin, pick))

    def choose(g: Column) -> Column:
        packed = F.transform(g, lambda x, i: F.shiftleft(F.shiftrightunsigned(x, 1 + POSITION_BITS), POSITION_BITS)
                             .bitwiseOR(i.cast("long")))
        own = _let(F.sort_array(packed), lambda s: F.filter(
            s, lambda x, i: (i < selected) | (slot(F.get(s, F.greatest(i - selected, F.lit(0)))) != slot(x))))
        least = F.sort_array(_let(own, lambda s: F.when(F.size(s) == selected << SLOT_BITS, s).otherwise(
            F.array_union(s, _let(packed, lambda p: fill(g, p, s))))))
        # The same values with the position above the hash: sorted, they are in text order within each slot.
        turned = F.transform(least, lambda x: F.shiftleft(slot(x), 63 - SLOT_BITS)
                             .bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(low)), HASH_BITS))
                             .bitwiseOR(F.shiftright(x, POSITION_BITS).bitwiseAND(F.lit((1 << HASH_BITS) - 1))))
        position = lambda x: F.shiftright(x, HASH_BITS).bitwiseAND(F.lit(low)).cast("int")
        member = lambda s, x, i: F.when(slot(F.get(s, i)) == slot(x), F.get(g, position(F.get(s, i))))
        tuples = lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (i == 0) | (slot(F.get(s, F.greatest(i - 1, F.lit(0)))) != slot(x)),
            F.shiftleft(slot(x), 32).bitwiseOR(F.shiftrightunsigned(
                F.xxhash64(*[member(s, x, i + j) for j in range(selected)]), 32)))), lambda x: x.isNotNull())
        return _let(F.sort_array(turned), tuples)

    return _let(_numbered(_let(tokens, kmers)), choose)


def likeness(a: Column, b: Column) -> Column:
    """Agreeing slots over the slots that either sketch fills; 1 for two empty sketches."""
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, 32))
    filled = F.size(F.array_union(slots(a), slots(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(filled, F.lit(1)))


def as_text(s: Column) -> Column:
    """A sketch as hexadecimal text, ten digits a slot."""
    return F.array_join(F.transform(s, lambda x: F.lower(F.lpad(F.hex(x), 10, "0"))), "")


def fingerprint_documents(documents: DataFrame, k: int = KMER_WORDS, selected: int = SELECTED) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text."""
    return documents.select("doc_id", as_text(sketch(F.col("text"), k, selected)).alias("fingerprint"))
