"""Document fingerprints by consistent weighted sampling.

A word that a text has n times weighs n times its length.  The text's terms are
the single occurrences: a word's first, second and so on to its n-th, each
weighing as many characters as the word has.  For every term of weight S the
sampler draws, from hashes of the term alone, r and c from Gamma(2, 1) and b
from Uniform(0, 1), and forms

    t = floor(ln S / r + b)        a = c / exp(r * (t - b + 1))

The term with the smallest ``a`` is sampled, as the pair (term, t).  Two texts
sample the same pair with probability equal to their generalised Jaccard
similarity: over all words, the sum of the smaller weights over the sum of the
larger ones.  Terms are first dealt by hash into ``SLOTS`` slots, and each slot
samples once, so a term is drawn for once and not once per slot; the share of
agreeing slots estimates the similarity.  As the occurrences of a frequent word
are dealt singly, no slot weighs much more than others, also in texts of few
distinct words.

Occurrences are numbered within a text by sorting its words, so the only
grouping keeps one number per text and slot, combined before anything is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 64
_EMPTY = "----"
_SPACE = "\t\n\x0b\x0c\r"
# A word with all its repeats, in sorted words that each end in a blank.
_RUN = r"([^ ]++ )\1*+"
_DRAW_BITS = 25
_ID_BITS = 16


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1) from 25 of the 64 hash bits."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << _DRAW_BITS) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0 ** -_DRAW_BITS)


def fingerprint(texts: DataFrame, keys: list[str], text: str, out: str = "fingerprint") -> DataFrame:
    """One row per distinct ``keys`` with the fingerprint of its ``text``.

    The fingerprint has four characters per slot: a hexadecimal name of the
    sampled pair, or ``----`` where no term fell into the slot.  A null or
    blank text has only empty slots.  Rows that share their keys are read as
    copies of one text: a word counts as often as in the row that has it most.
    If ``texts`` is already partitioned by some of ``keys``, no
    further shuffle is needed.  Other columns of ``texts`` are ignored.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    rows = texts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(text).alias("_text"))
    words = F.split(F.translate(F.coalesce("_text", F.lit("")), _SPACE, " " * len(_SPACE)), " ")
    in_order = F.concat(F.ltrim(F.array_join(F.sort_array(words), " ")), F.lit(" "))
    # What follows the last run is blank, so texts without words keep a row.
    runs = rows.select(*names, F.explode(F.split(F.regexp_replace(in_order, _RUN, "$0\n"), "\n")).alias("_run")).select(
        *names, F.substring_index("_run", " ", 1).alias("_term"), F.length("_run").alias("_chars"))
    count = F.greatest(F.expr("int(_chars div (length(_term) + 1))"), F.lit(1))
    terms = runs.select(*names, "_term", F.explode(F.sequence(F.lit(1), count)).alias("_nth")).select(
        *names,
        F.length("_term").alias("_size"),
        F.xxhash64("_term", "_nth", F.lit(1)).alias("_x"),
        F.xxhash64("_term", "_nth", F.lit(2)).alias("_y"),
    )
    draws = terms.select(
        *names, "_size", "_x",
        (-F.log(_uniform(F.col("_x"), 0) * _uniform(F.col("_x"), _DRAW_BITS))).alias("_r"),
        F.log(-F.log(_uniform(F.col("_y"), 0) * _uniform(F.col("_y"), _DRAW_BITS))).alias("_ln_c"),
        _uniform(F.xxhash64("_x", "_y"), 0).alias("_b"),
        F.shiftrightunsigned("_y", 2 * _DRAW_BITS).bitwiseAND(F.lit(SLOTS - 1)).cast("int").alias("_slot"),
    ).withColumn("_t", F.floor(F.log(F.greatest("_size", F.lit(1)).cast("double")) / F.col("_r") + F.col("_b")))
    # ln a, shifted to be positive, in the upper bits of one integer and the
    # name of the pair in the lower ones: its minimum is the sampled pair.
    ln_a = F.col("_ln_c") - F.col("_r") * (F.col("_t") - F.col("_b") + 1)
    ranked = F.shiftleft(((ln_a + 256) * F.lit(float(1 << 36))).cast("bigint"), _ID_BITS)
    name = F.xxhash64("_x", "_t").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    sampled = draws.select(
        *names, F.when(F.col("_size") > 0, F.col("_slot")).otherwise(F.lit(-1)).alias("_slot"),
        ranked.bitwiseOR(name).alias("_pair"),
    ).groupBy(*names, "_slot").agg(F.min("_pair").alias("_pair"))
    label = F.lpad(F.lower(F.hex(F.col("_pair").bitwiseAND(F.lit((1 << _ID_BITS) - 1)))), 4, "0")
    slots = sampled.groupBy(*names).agg(F.map_from_entries(F.collect_list(F.struct("_slot", label))).alias("_slots"))
    filled = F.array(*[F.coalesce(F.try_element_at("_slots", F.lit(i)), F.lit(_EMPTY)) for i in range(SLOTS)])
    return slots.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], F.array_join(filled, "").alias(out))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1.

    Slots that are empty in both say nothing and are left out; two texts
    without any word are alike.
    """
    def part(f: Column, slot: Column) -> Column:
        return F.substring(f, slot * 4 + 1, F.lit(4))

    slots = F.array(*[F.lit(i) for i in range(SLOTS)])
    used = F.filter(slots, lambda i: (part(a, i) != _EMPTY) | (part(b, i) != _EMPTY))
    same = F.filter(used, lambda i: part(a, i) == part(b, i))
    return F.when(F.size(used) == 0, F.lit(1.0)).otherwise(F.size(same) / F.greatest(F.size(used), F.lit(1)))
