"""Custom Python scorers for language detection and sentiment."""

import pkgutil
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stayledger.functions.labels import ENGLISH, UNKNOWN
from stayledger.functions.text import MIN_SCORABLE_CHARS, WHITESPACE
from stayledger.operators.analysis import RESULTS_TYPE, Analyzer
from stayledger.operators.columns import compute_once

# A scorer maps a text to its `lang` and `score`. The factory is called once per task, so load any
# model there.
Scorer = Callable[[str], Mapping]
ScorerFactory = Callable[[], Scorer]

_FALLBACK_RESULT = UNKNOWN, 0.0

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _score_with_fallback(scorer: Scorer, text: str | None) -> tuple[str, float]:
    if text is None or len(text.strip(WHITESPACE)) < MIN_SCORABLE_CHARS:
        return _FALLBACK_RESULT
    try:
        result = scorer(text)
        lang = str(result["lang"] or UNKNOWN)
        return lang, float(result["score"]) if lang == ENGLISH else 0.0
    except Exception:
        return _FALLBACK_RESULT


def _make_scorer_udf(scorer_factory: ScorerFactory) -> Callable:
    @arrow_udf(RESULTS_TYPE)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = scorer_factory()
        result_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [_score_with_fallback(scorer, t) for t in texts.to_pylist()],
                result_type,
            )

    return score_texts


def apply_text_udf(
    df: DataFrame, column: str, scorer_factory: ScorerFactory, name: str = "score_text"
) -> DataFrame:
    """Register a custom scorer as the session UDF `name` and add its output as `results`.

    Replaces any existing function with that name. Text that is very short, or on which the scorer
    raises, is `unknown`; non-English text scores 0. An error in the factory fails the job, since it
    would otherwise mark every review as `unknown`.
    """
    scorer_udf = df.sparkSession.udf.register(name, _make_scorer_udf(scorer_factory))
    return compute_once(df, "results", scorer_udf(column))


def load_analyzer(factory_path: str) -> Analyzer:
    """Load an analyzer from the scorer factory at `package.module:function`.

    The factory must also be importable on the executors. Raises if it cannot be loaded, since
    falling back to a different scorer is not allowed.
    """
    scorer_factory = pkgutil.resolve_name(factory_path)
    if not callable(scorer_factory()):
        raise TypeError(f"{factory_path} does not return a function of a text")
    return partial(apply_text_udf, scorer_factory=scorer_factory)


def exclamation_scorer() -> Scorer:
    """Return a model-free example scorer that treats ASCII text as English and `!` as positive."""
    letter_pattern = re.compile("[A-Za-z]")

    def score(text: str) -> dict:
        if not letter_pattern.search(text):
            raise ValueError("The text has no letters to go by")
        exclamations = text.count("!")
        return {
            "lang": ENGLISH if text.isascii() else "other",
            "score": exclamations / (exclamations + 1),
        }

    return score


def punctuation_scorer() -> Scorer:
    """Return an example scorer that treats "the" as English, `!` as positive and `,` as negative."""
    digit_pattern = re.compile("[0-9]")

    def score(text: str) -> dict:
        if digit_pattern.search(text):
            raise ValueError("The text has figures, whose commas are no reservations")
        exclamations = text.count("!")
        commas = text.count(",")
        lang = ENGLISH if "the" in text.lower() else "other"
        return {
            "lang": lang,
            "score": (exclamations - commas) / (exclamations + commas + 1),
        }

    return score
