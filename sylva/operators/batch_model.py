"""Running user model code on batches of vectors.

User code comes either as a function ``f(X) -> answers`` or as a class
whose constructor loads the model and whose ``predict(X, feature_names)``
answers a whole batch. It runs in an iterator Pandas UDF: the class is
built once per worker process (never per task, batch or row), batches arrive
through Arrow, and each answer stays aligned with its own row. A batch whose
answer count differs from its size fails the job rather than misalign answers.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MisalignedAnswers(ValueError):
    """A model gave more or fewer answers than it got vectors."""


@cache
def _loaded(model_class: type) -> Callable:
    """The ``predict`` of a model that stays loaded while its worker process lives."""
    return model_class().predict


def _answers(predict: Callable, X: list, names: list[str] | None) -> list:
    answers = list(predict(X, names))
    if len(answers) != len(X):
        raise MisalignedAnswers(f"model answered {len(answers)} values for a batch of {len(X)}")
    return answers


def _by_halves(predict: Callable, X: list, names: list[str] | None, cast: Callable) -> list[tuple]:
    """An answer or the text of an exception for each vector.

    A batch that fails is asked again in halves, and so on, so that only vectors that
    fail alone lose their answer and the others are still answered many at a time.
    """
    out: list[tuple] = [(None, None)] * len(X)
    parts = [(0, len(X))]
    while parts:
        start, stop = parts.pop()
        try:
            answers = [cast(a) for a in _answers(predict, X[start:stop], names)]
            out[start:stop] = [(a, None) for a in answers]
        except Exception as e:
            middle = (start + stop) // 2
            if stop - start > 1:
                parts += [(start, middle), (middle, stop)]
            elif stop > start:
                out[start] = (None, str(e) or type(e).__name__)
    return out


def _given(kind: type) -> Callable:
    """Turns an answer into ``kind``; no answer is an error."""
    def cast(answer):
        if answer is None:
            raise ValueError("no answer")
        return kind(answer)
    return cast


_KINDS = {"double": _given(float), "bigint": _given(int), "string": _given(str)}


def apply_batch_model(df: DataFrame, array_col: str, fn_or_class, out: str = "answer",
                      return_type: str = "double", feature_names: Sequence[str] | None = None,
                      error: str | None = None) -> DataFrame:
    """Append ``out``: the user code's answer for each row's vector, computed a batch at a time.

    An exception in user code ends the job, unless ``error`` names a column for
    its text: then a failing batch is asked again in halves, and only the rows
    that fail by themselves lose their answer. A model that cannot be loaded, a
    missing answer and one that is not of ``return_type`` are errors of that kind
    too, so either the answer or the error is null, never both.
    """
    names = list(feature_names) if feature_names else None
    cast = _KINDS.get(return_type, _given(lambda answer: answer))

    @F.pandas_udf(f"answer {return_type}, error string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predict = (lambda X, names: _loaded(fn_or_class)(X, names)) if inspect.isclass(fn_or_class) else lambda X, names: fn_or_class(X)
        for batch in batches:
            X = [list(v) if v is not None else None for v in batch]
            if error is None:
                rows = [(a, None) for a in _answers(predict, X, names)]
            else:
                rows = _by_halves(predict, X, names, cast)
            yield pd.DataFrame(rows, columns=["answer", "error"])

    answered = df.withColumn(out, run(F.col(array_col)))
    if error is not None:
        answered = answered.withColumn(error, F.col(out)["error"])
    return answered.withColumn(out, F.col(out)["answer"])
