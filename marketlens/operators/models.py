"""Models that run in Python on executors: an Arrow-batched wrapper around any
batch predictor, and a loader for sequence classifiers exported to ONNX.

The predictor is built once per Python worker process (not per row or per
batch) and scores texts in mini-batches inside each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_loaded: dict[str, Callable] = {}


class BatchModel:
    """A model given as ``loader() -> predict(list[str]) -> 2-D array of logits``.

    ``name`` identifies the loaded predictor in each worker, so the loader
    runs once per worker. Null texts give null logits and never reach the
    predictor.
    """

    def __init__(self, name: str, loader: Callable[[], Callable], batch_size: int = 32):
        self.name = name
        self.loader = loader
        self.batch_size = batch_size

    def logits(self, text: Column) -> Column:
        from pyspark.sql import SparkSession

        from marketlens.session import ship_package

        active = SparkSession.getActiveSession()
        if active is not None:
            ship_package(active)
        name, loader, size = self.name, self.loader, self.batch_size

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def _logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            if name not in _loaded:
                _loaded[name] = loader()
            predict = _loaded[name]
            for texts in batches:
                out = pd.Series([None] * len(texts), dtype=object)
                present = [i for i, t in enumerate(texts) if t is not None]
                for start in range(0, len(present), size):
                    idx = present[start:start + size]
                    scores = np.asarray(predict([texts.iloc[i] for i in idx]), dtype=float)
                    for row, i in enumerate(idx):
                        out.iloc[i] = scores[row].tolist()
                yield out

        # Nondeterministic: the optimizer must not copy the model call.
        return _logits.asNondeterministic()(text)


def onnx_sequence_classifier(model_path: str, tokenizer_path: str, max_length: int = 512,
                             providers: list[str] | None = None) -> Callable[[], Callable]:
    """Loader for a sequence classifier exported to ONNX with a tokenizers
    JSON file. Texts are truncated to ``max_length`` tokens, the model's
    input limit, and padded per mini-batch."""

    def load() -> Callable:
        import onnxruntime
        from tokenizers import Tokenizer

        session = onnxruntime.InferenceSession(model_path, providers=providers or ["CPUExecutionProvider"])
        wanted = {i.name for i in session.get_inputs()}
        tok = Tokenizer.from_file(tokenizer_path)
        tok.enable_truncation(max_length=max_length)
        tok.enable_padding()

        def predict(texts: list[str]):
            enc = tok.encode_batch(texts)
            feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                     "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
            if "token_type_ids" in wanted:
                feeds["token_type_ids"] = np.array([e.type_ids for e in enc], dtype=np.int64)
            return session.run(None, {k: v for k, v in feeds.items() if k in wanted})[0]

        return predict

    return load


def stand_in_predictor(multipliers=(7, 11, 13), modulus=101, scale=25.0, shift=2.0) -> Callable:
    """The stand-in model's logits computed in Python, for checking the
    Arrow path against the native expression."""

    def predict(texts: list[str]):
        n = np.array([len(t) for t in texts], dtype=np.int64)[:, None]
        m = np.array(multipliers, dtype=np.int64)[None, :]
        return ((n * m) % modulus) / scale - shift

    return predict
