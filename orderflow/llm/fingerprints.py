"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted terms: its words and how often each occurs.  For
every position of the fingerprint each term draws a sample from gamma and uniform
variates that its hash fixes, scaled by its weight; the smallest one is kept.  Two
documents keep the same sample with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over that of the larger ones.
The share of equal samples estimates a similarity J with a standard error of
sqrt(J (1 - J) / samples): with the usual 40 samples 0.06 at 0.8, and 0.08 at most.

Everything is built-in expressions.  If the input is already partitioned by some
of the key columns, nothing is shuffled.

Null and empty texts hold one empty word: they are alike and unlike any other
text.  Rows that share all key columns count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 40
BLANKS = " \t\n\x0b\f\r"
LOW_BITS = (1 << 16) - 1


def gamma(bits: Column, width: int) -> Column:
    """A Gamma(2, 1) variate, minus the logarithm of two uniform ones of ``width`` bits each."""
    a = bits.bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)
    b = F.shiftrightunsigned(bits, width).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)
    return F.lit(2 * width * math.log(2)) - F.log(a * b)


def sample(term: Column, log_weight: Column, position: int) -> Column:
    """A term's sample at a position: its arrival time in the upper 48 bits, what it is in the lower 16.

    With r and c drawn from Gamma(2, 1) and b from (0, 1), the weight falls in
    step t = floor(ln(weight) / r + b), which arrives at c exp(-r (t - b + 1)).
    That is below 64, so a long holds it in units of 2 ** -41.
    """
    first = F.xxhash64(term, F.lit(position))
    second = F.xxhash64(first)
    r, c = gamma(first, 32), gamma(second, 24)
    b = F.shiftrightunsigned(second, 48) * F.lit(2.0 ** -16)
    step = F.floor(log_weight / r + b)
    arrival = c * F.exp(r * (b - step - 1))
    return F.shiftleft((arrival * F.lit(2.0 ** 41)).cast("long"), 16).bitwiseOR(
        term.bitwiseXOR(step).bitwiseAND(F.lit(LOW_BITS)))


def weighted_terms(texts: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """``term`` (the hash of a lower-cased word) and ``log_weight`` (of its count) for each key."""
    words = F.split(F.lower(F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(BLANKS))), f"[{BLANKS}]+")
    return (texts.select(*keys, F.explode(words).alias("word"))
                 .groupBy(*keys, F.xxhash64("word").alias("term"))
                 .agg(F.log(F.count(F.lit(1))).alias("log_weight")))


def fingerprints(terms: DataFrame, keys: Sequence[str], samples: int = SAMPLES) -> DataFrame:
    """``signature``, an array of ``samples`` integers, for each key of a table of weighted terms."""
    kept = terms.groupBy(*keys).agg(*[F.min(sample(F.col("term"), F.col("log_weight"), i)).alias(f"_s{i}")
                                      for i in range(samples)])
    return kept.select(*keys, F.array(*[F.col(f"_s{i}").bitwiseAND(F.lit(LOW_BITS)).cast("int")
                                        for i in range(samples)]).alias("signature"))


def document_fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text",
                          samples: int = SAMPLES) -> DataFrame:
    """``signature`` of each whole text."""
    return fingerprints(weighted_terms(texts, keys, text_col), keys, samples)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)


def signature_text(signature: Column) -> Column:
    """A signature as text, four hexadecimal digits a sample."""
    return F.array_join(F.transform(signature, lambda s: F.lower(F.lpad(F.hex(s), 4, "0"))), "")
