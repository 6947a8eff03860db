"""Score arithmetic on class logits: softmax, ranking, rounded maps, top label.

When the number of classes ``n`` is known (it is whenever labels are), the
expressions are unrolled over the array's indices, which keeps them in
whole-stage generated code; without it they fall back to higher-order
functions, which Spark evaluates row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _at(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def softmax(logits: Column, n: int | None = None) -> Column:
    """Probabilities from logits in double, shifted by the maximum so that
    very large or small logits do not overflow. Null stays null."""
    if n:
        top = F.greatest(*[_at(logits, i) for i in range(n)]) if n > 1 else _at(logits, 0)
        shifted = [F.exp(_at(logits, i) - top) for i in range(n)]
        total = reduce(lambda a, b: a + b, shifted)
        return F.when(logits.isNotNull(), F.array(*[e / total for e in shifted]))
    top = F.array_max(logits)
    shifted = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def class_ranking(probs: Column, n: int | None = None) -> Column:
    """Class indices by falling probability; exact ties put the higher index first."""
    if n:
        pairs = F.array(*[F.struct(_at(probs, i).alias("p"), F.lit(i).alias("i")) for i in range(n)])
        return F.when(probs.isNotNull(), F.sort_array(pairs, asc=False).getField("i"))
    pairs = F.transform(probs, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    return F.transform(F.sort_array(pairs, asc=False), lambda s: s["i"])


def round_half_even(x: Column, decimals: int = 4) -> Column:
    """Round as numpy.round does: rint(x * 10^d) / 10^d, ties to even."""
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def labels_array(labels: list[str]) -> Column:
    return F.array(*[F.lit(label) for label in labels])


def score_map(probs: Column, labels: list[str], decimals: int = 4) -> Column:
    """Map from class label to probability rounded to ``decimals`` places."""
    rounded = F.array(*[round_half_even(_at(probs, i), decimals) for i in range(len(labels))])
    return F.when(probs.isNotNull(), F.map_from_arrays(labels_array(labels), rounded))


def top_label(ranking: Column, labels: list[str]) -> Column:
    """Label of the first ranked class, decided before any rounding."""
    return F.get(labels_array(labels), F.get(ranking, 0))
