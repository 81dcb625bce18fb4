"""Document fingerprints by consistent weighted sampling, in DataFrame functions alone.

A text is a set of words weighted by how often they occur.  For each of SAMPLES draws,
every word gets a rank from gamma variates that depend on the word and the draw alone;
the word with the lowest rank is the sample, together with the step its weight has
reached.  Two texts agree on a draw with a chance equal to their generalised Jaccard
similarity: shared weight over joint weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLES = 32
#: Hexadecimal digits of one sample within a fingerprint.
DIGITS = 4
#: Which of two texts holds a word with a given weight.
FIRST, SECOND, BOTH = 0, 1, 2


def _names(text: Column, side: int) -> Column:
    """Words of a text as even numbers, or as the odd ones that follow for side 1."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r ]+", " ")), " ")
    return F.transform(words, lambda w: F.shiftleft(F.xxhash64(w), 1).bitwiseOR(F.lit(side)))


def _weighted(names: Column) -> Column:
    """Distinct names as (name, weight), in order."""
    def runs(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(w))
        first = F.filter(places, lambda i: (i == 1) | (F.get(w, i - 1) != F.get(w, i - 2)))
        after = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(w) + 1))
        return F.zip_with(first, after, lambda a, b: F.struct(
            F.get(w, a - 1).alias("name"), (b - a).cast("double").alias("weight")))

    # A lambda over one array computes the sorted names once.
    return F.flatten(F.transform(F.array(F.sort_array(names)), runs))


def _sides(words: Column) -> Column:
    """Weighted words of two texts as (name, weight, side); BOTH where they weigh the same.

    The two entries of a common word are neighbours; of equal ones only the first is kept.
    """
    def mark(w: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            twin = lambda y, d: (y["name"] == x["name"] + d) & (y["weight"] == x["weight"])
            odd = x["name"].bitwiseAND(F.lit(1)) == 1
            side = (F.when(odd & twin(F.get(w, i - 1), -1), F.lit(None)).when(odd, SECOND)
                    .when(twin(F.get(w, i + 1), 1), BOTH).otherwise(FIRST))
            return F.struct(x["name"].alias("name"), x["weight"].alias("weight"), side.alias("side"))
        return F.filter(F.transform(w, one), lambda x: x["side"].isNotNull())

    return F.flatten(F.transform(F.array(words), mark))


def _rank(draw: int) -> Column:
    """Rank of a word in one draw, above the name of its sample; smallest wins."""
    bits = F.xxhash64("word", F.lit(draw))
    more = F.xxhash64(bits)
    half = lambda x, shift: (F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(0x7FFFFFFF)) + 0.5) / 2.0**31
    # Gamma variates of shape two are sums of two exponential ones.
    r = -F.log(half(bits, 0) * half(bits, 32))
    c = -F.log(half(more, 0) * half(more, 32))
    beta = half(F.shiftright(bits, 11).bitwiseXOR(more), 7)
    step = F.floor(F.col("log_weight") / r + beta)
    rank = F.log(c) - r * (step - beta + 1)
    name = F.xxhash64("word", step).bitwiseAND(F.lit(0xFFFF))
    return F.shiftleft(((rank + 4096) * 2.0**34).cast("long"), 16).bitwiseOR(name)


def _least(rows: DataFrame, keys: list[str], words: Column, *more: str) -> DataFrame:
    """Lowest rank of each draw over the words of equal rows, and how many rows there are."""
    rows = rows.select(*keys, F.posexplode(words).alias("_place", "_word"))
    rows = rows.select(
        *keys, "_place", F.shiftrightunsigned("_word.name", 1).alias("word"),
        F.log("_word.weight").alias("log_weight"), *[F.col(f"_word.{c}").alias(f"_{c}") for c in more])
    return rows.groupBy(*keys, *[f"_{c}" for c in more]).agg(
        F.sum((F.col("_place") == 0).cast("long")).alias("_copies"),
        *[F.min(_rank(k)).alias(f"_s{k}") for k in range(SAMPLES)])


def _written(samples: list[Column]) -> Column:
    return F.concat(*[F.lpad(F.lower(F.hex(s.bitwiseAND(F.lit(0xFFFF)))), DIGITS, "0") for s in samples])


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")


def _text_name(*texts: str) -> Column:
    """Tells rows with equal keys but other texts apart."""
    return F.struct(F.xxhash64(*texts), F.xxhash64(F.lit(1), *texts)).alias("_text")


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The key columns of every row with the fingerprint of its text.

    Words are split at ASCII white space, as they stand.  Null, empty and blank texts all
    have the fingerprint of a single empty word.  Repeated rows stay repeated.
    """
    rows = docs.select(*keys, _text_name(text_col), F.col(text_col).alias("_a"))
    least = _least(rows, [*keys, "_text"], _weighted(_names(F.col("_a"), 0)))
    samples = [F.col(f"_s{k}") for k in range(SAMPLES)]
    return _repeated(least.select(*keys, "_copies", _written(samples).alias("fingerprint")))


def fingerprint_pairs(docs: DataFrame, keys: list[str], first_col: str, second_col: str) -> DataFrame:
    """The key columns of every row with (first, second): the fingerprints of its two texts.

    Equal to :func:`fingerprints` of each, but a word that both texts hold equally often is
    ranked once for both, which saves much of the work on two versions of one text.
    """
    rows = docs.select(*keys, _text_name(first_col, second_col), F.col(first_col).alias("_a"),
                       F.col(second_col).alias("_b"))
    names = F.concat(_names(F.col("_a"), 0), _names(F.col("_b"), 1))
    least = _least(rows, [*keys, "_text"], _sides(_weighted(names)), "side")
    both = least.groupBy(*keys, "_text").agg(F.sum("_copies").alias("_copies"), *[
        F.min(F.when(F.col("_side") != other, F.col(f"_s{k}"))).alias(f"_{name}{k}")
        for name, other in (("first", SECOND), ("second", FIRST)) for k in range(SAMPLES)])
    return _repeated(both.select(*keys, "_copies", *[
        _written([F.col(f"_{name}{k}") for k in range(SAMPLES)]).alias(name) for name in ("first", "second")]))


def likeness(a: str, b: str) -> Column:
    """Share of samples on which the fingerprints in two columns agree."""
    same = [(F.substring(a, 1 + k * DIGITS, DIGITS) == F.substring(b, 1 + k * DIGITS, DIGITS)).cast("int")
            for k in range(SAMPLES)]
    return sum(same[1:], same[0]) / SAMPLES
