"""Sentiment scoring: models that turn a text column into class logits, the
labels that travel with a model, and the scoring of post and article tables.

A model gives ``logits(text) -> array<double>`` as a Column. The stand-in
model is a native expression; a pretrained model runs as an iterator pandas
UDF that loads its weights once per Python worker and scores Arrow batches.
Softmax, ranking, rounding and labelling stay native either way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.scores import class_ranking, score_map, softmax, top_label
from marketlens.functions.text import mask_text

POST_MODEL = "post-sentiment-base"
NEWS_MODEL = "news-sentiment-base"
MAX_CLASSES = 1024


def model_labels(model_classes: DataFrame, model_name: str) -> list[str]:
    """Labels of a model by class index, read from a model-classes table.

    The table has one row per class (copies allowed), so it is bounded by the
    model's output size; more than MAX_CLASSES classes is rejected rather than
    collected. Indices must run 0..n-1 with one label each.
    """
    rows = (model_classes.where(F.col("model_name") == F.lit(model_name))
            .select("class_index", "label").distinct()
            .orderBy("class_index").limit(MAX_CLASSES + 1).collect())
    if not rows:
        raise ValueError(f"no classes for model {model_name!r}")
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"model {model_name!r} has more than {MAX_CLASSES} classes")
    indices = [r["class_index"] for r in rows]
    if indices != list(range(len(rows))):
        raise ValueError(f"model {model_name!r} class indices are not 0..n-1 once each: {indices}")
    return [r["label"] for r in rows]


@dataclass(frozen=True)
class StandInModel:
    """Deterministic stand-in for a sequence classifier.

    Logit i is ((L * m_i) mod 101) / 25 - 2, with L the code-point length of
    the text. It depends only on length, so it exercises the data flow and the
    score arithmetic, not sentiment. Null text gives null logits.
    """

    multipliers: tuple[int, ...] = (7, 11, 13)
    modulus: int = 101
    scale: float = 25.0
    shift: float = 2.0

    @property
    def n_classes(self) -> int:
        return len(self.multipliers)

    def logits(self, text: Column) -> Column:
        n = F.length(text)
        entries = [((n * F.lit(m)) % F.lit(self.modulus)) / F.lit(self.scale) - F.lit(self.shift)
                   for m in self.multipliers]
        return F.when(text.isNotNull(), F.array(*entries))


def with_scores(df: DataFrame, text_col: str, model, labels: list[str],
                mask: bool, wanted: tuple[str, ...]) -> DataFrame:
    """Add the ``wanted`` columns among logits, probs, ranking, scores and label
    for ``text_col`` (masked first when ``mask``).

    The logits are computed once into a column and reused, so a model that
    runs in Python is called once per row.
    """
    text = mask_text(F.col(text_col)) if mask else F.col(text_col)
    n = len(labels) or getattr(model, "n_classes", None)
    # The model input is its own column, so the mask is computed once per row
    # however often the model refers to its input.
    scored = (df.withColumn("_text", text)
              .withColumn("_logits", model.logits(F.col("_text")))
              .withColumn("_probs", softmax(F.col("_logits"), n))
              .withColumn("_ranking", class_ranking(F.col("_probs"), n)))
    cols = {
        "logits": F.col("_logits"),
        "probs": F.col("_probs"),
        "ranking": F.col("_ranking"),
        "scores": score_map(F.col("_probs"), labels),
        "label": top_label(F.col("_ranking"), labels),
    }
    for name in wanted:
        scored = scored.withColumn(name, cols[name])
    return scored.drop("_text", "_logits", "_probs", "_ranking")


def label_posts(posts: DataFrame, model, labels: list[str], out: str = "polarity") -> DataFrame:
    """Add a sentiment label scored on the masked text; the text stays unmasked."""
    return with_scores(posts, "tweet", model, labels, mask=True, wanted=("label",)) \
        .withColumnRenamed("label", out)
