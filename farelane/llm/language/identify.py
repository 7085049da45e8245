"""Language identification that treats each document as a mixture of words from several languages."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.core.arrays import lengths_to_offsets
from farelane.llm.core.batches import batch_udf, list_array, struct_array
from farelane.llm.core.documents import make_unique_name, expand_struct
from farelane.llm.core.words import Words
from farelane.llm.language.mixture import select_languages
from farelane.llm.language.model import BACKGROUND_LOG_PROB, LanguageModel

UNDETERMINED = "und"
LANGUAGE_PENALTY = 3.0
MIN_CONFIDENCE = 0.5
MIN_SCORE = 0.25

_SCHEMA = "lang_pred string, score double, confidence double, languages array<struct<lang string, share double>>"
_SLICE_BYTES = 2**18

# Floor on a word's likelihood relative to its best language. Limits the impact of outliers such as names or long codes.
_MIN_LIKELIHOOD = 1e-4


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = LANGUAGE_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``confidence`` and ``languages`` columns, based only on the full ``text``.

    ``languages`` lists the selected languages and their word shares, sorted by descending share and then
    name; ``lang_pred`` is the top language. ``confidence`` is the posterior probability of this set against
    the individual unselected languages, times the fraction of words that resemble any language in the model.
    ``score`` is ``confidence`` times the top share. If the text is null or has no letters, or the model has
    no languages, the result is ``und``, zeros and an empty list. Does not trigger a shuffle.
    """
    return expand_struct(docs, _language_id_column(model, penalty))


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = MIN_CONFIDENCE,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows where :func:`identify_languages` detects a language and meets both thresholds. Adds no columns.

    The defaults keep mixtures of a few known languages; raise ``min_score`` to favour monolingual texts.
    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    temp_col = make_unique_name(docs.columns, "identified")
    identified = docs.withColumn(
        temp_col, F.explode(F.array(_language_id_column(model, LANGUAGE_PENALTY)))
    )
    score = F.col(temp_col)["score"]
    confidence = F.col(temp_col)["confidence"]
    return identified.filter(
        (score > 0) & (score >= min_score) & (confidence >= min_confidence)
    ).drop(temp_col)


def _language_id_column(model: LanguageModel, penalty: float) -> Column:
    return batch_udf(partial(_identify_batch, model, penalty), _SCHEMA, _SLICE_BYTES)(
        "text"
    )


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, digits=False)
    is_scorable = words.has_letter & bool(model.languages)
    # Column 0 represents the undetermined language; it ranks first only when all shares are 0.
    shares = np.zeros((len(texts), 1 + len(model.languages)))
    confidence = np.zeros(len(texts))
    if is_scorable.any():
        lengths = np.diff(words.offsets)
        scores = model.word_log_likelihoods(words)
        cum_recognised = lengths_to_offsets(
            scores.max(axis=0) > BACKGROUND_LOG_PROB * (words.ends - words.starts + 1)
        )
        scores = scores.compress(np.repeat(is_scorable, lengths), axis=1)
        shares[is_scorable, 1:], confidence[is_scorable] = _infer_mixtures(
            scores, lengths[is_scorable], penalty
        )
        confidence *= (np.diff(cum_recognised[words.offsets]) + 1) / (lengths + 1)

    labels = pa.array([UNDETERMINED, *model.languages])
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    selected = struct_array(
        lang=labels.take(order[sorted_shares > 0]),
        share=sorted_shares[sorted_shares > 0],
    )
    return struct_array(
        lang_pred=labels.take(order[:, 0]),
        score=np.clip(sorted_shares[:, 0] * confidence, 0, 1),
        confidence=confidence,
        languages=list_array(
            selected, lengths_to_offsets((sorted_shares > 0).sum(axis=1))
        ),
    )


def _infer_mixtures(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's language shares and the posterior of its mixture against the unselected languages."""
    relative_scores = np.maximum(
        scores - scores.max(axis=0), np.float32(np.log(_MIN_LIKELIHOOD))
    )
    shares, mixture_loglik = select_languages(np.exp(relative_scores), lengths, penalty)
    monolingual_loglik = np.add.reduceat(
        relative_scores, lengths_to_offsets(lengths)[:-1], axis=1
    )
    unselected_loglik = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_loglik), axis=0
    )
    return shares.T, np.exp(
        mixture_loglik - np.logaddexp(mixture_loglik, unselected_loglik)
    )
