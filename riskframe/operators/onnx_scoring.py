"""Scoring a table with an exported ONNX model inside Arrow batches.

The model file is shipped to every executor with ``addFile`` and one
inference session is kept per Python worker. Inputs are either one float
matrix built from the feature columns or named inputs matched to columns
ignoring case; models with a fixed batch size get their rows in padded
chunks of that size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import Tuple

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SESSIONS: dict[str, object] = {}


def _session(name: str):
    if name not in _SESSIONS:
        import onnxruntime as ort
        _SESSIONS[name] = ort.InferenceSession(SparkFiles.get(name), providers=["CPUExecutionProvider"])
    return _SESSIONS[name]


def _class_probability(outputs: list, names: list[str], class_index: int) -> np.ndarray:
    """Pick the probability output by name or type (a matrix or a list of class maps)."""
    pos = next((i for i, n in enumerate(names) if "prob" in n.lower()), len(outputs) - 1)
    probs = outputs[pos]
    if isinstance(probs, list):
        if probs and class_index not in probs[0]:
            raise KeyError(f"class {class_index} not among the model's classes {sorted(probs[0])}")
        return np.array([float(m[class_index]) for m in probs], dtype="float64")
    arr = np.asarray(probs, dtype="float64")
    if arr.ndim == 1:
        return arr
    if class_index >= arr.shape[1]:
        raise IndexError(f"class {class_index} out of range for {arr.shape[1]} classes")
    return arr[:, class_index]


def score_onnx(df: DataFrame, model_path: str, features: Sequence[str], keep: Sequence[str],
               out: str = "prob", class_index: int = 1, null_value: float | None = None) -> DataFrame:
    """Class probability per row from an ONNX model file.

    Rows with a null feature get a null score unless ``null_value`` fills them.
    """
    spark = df.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    cols = list(features)

    @F.pandas_udf("double")
    def predict(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        sess = _session(name)
        inputs = sess.get_inputs()
        out_names = [o.name for o in sess.get_outputs()]
        for series in batches:
            frame = pd.concat(series, axis=1)
            frame.columns = cols
            missing = frame.isna().any(axis=1).to_numpy()
            values = frame.fillna(null_value if null_value is not None else 0.0).astype("float32")
            result = np.full(len(frame), np.nan)
            if len(inputs) == 1:
                fixed = inputs[0].shape[0] if isinstance(inputs[0].shape[0], int) else None
                step = fixed or max(1, len(frame))
                matrix = values.to_numpy()
                for start in range(0, len(frame), step):
                    chunk = matrix[start:start + step]
                    n = len(chunk)
                    if fixed and n < fixed:
                        chunk = np.vstack([chunk, np.zeros((fixed - n, chunk.shape[1]), dtype="float32")])
                    probs = _class_probability(sess.run(None, {inputs[0].name: chunk}), out_names, class_index)
                    result[start:start + n] = probs[:n]
            else:
                by_name = {c.lower(): c for c in cols}
                feeds = {i.name: values[by_name[i.name.lower()]].to_numpy().reshape(-1, 1) for i in inputs}
                result = _class_probability(sess.run(None, feeds), out_names, class_index)
            if null_value is None:
                result[missing] = np.nan
            yield pd.Series(result)

    scored = df.select(*keep, predict(*[F.col(c).cast("double") for c in cols]).alias(out))
    return scored.withColumn(out, F.when(~F.isnan(out), F.col(out)))
