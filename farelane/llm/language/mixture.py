"""Mixture weight estimation by expectation-maximisation (EM) and component selection by penalised likelihood.

All functions are vectorised over documents. ``likelihoods`` has shape (languages, words), and
``lengths`` holds each document's word count, which must be at least one.
"""

import numpy as np

from farelane.llm.core.arrays import lengths_to_offsets

CONVERGENCE_TOLERANCE = 1e-3


def fit_shares(
    likelihoods: np.ndarray, lengths: np.ndarray, language_mask: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood shares for the languages in ``language_mask``, iterating each document to convergence."""
    shares = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    unconverged = language_mask.sum(axis=0) > 1
    active = np.arange(len(lengths))
    while unconverged.any():
        active = active[unconverged]
        likelihoods, lengths = _only(unconverged, likelihoods, lengths)
        responsibilities = likelihoods * np.repeat(shares[:, active], lengths, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
        new_shares = (
            np.add.reduceat(responsibilities, lengths_to_offsets(lengths)[:-1], axis=1)
            / lengths
        )
        unconverged = (
            np.abs(new_shares - shares[:, active]).max(axis=0) > CONVERGENCE_TOLERANCE
        )
        shares[:, active] = new_shares
    return shares


def log_likelihood(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood of each document under its mixture."""
    word_likelihoods = (likelihoods * np.repeat(shares, lengths, axis=1)).sum(axis=0)
    return np.add.reduceat(
        np.log(word_likelihoods), lengths_to_offsets(lengths)[:-1], dtype=np.float64
    )


def select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select the best set of languages for each document and return its shares and log-likelihood.

    Languages are ranked by their share in the full mixture. The top k are then refitted for increasing
    k, with a penalty of ``penalty * log(2 + words)`` per language. The full mixture's log-likelihood is an
    upper bound, so a document's search stops early once the penalised bound cannot exceed its best score.
    """
    full_shares = fit_shares(
        likelihoods, lengths, np.ones((len(likelihoods), len(lengths)), bool)
    )
    upper_bound = log_likelihood(likelihoods, lengths, full_shares)
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    language_penalty = penalty * np.log(2 + lengths)

    best_shares = np.zeros_like(full_shares)
    best_loglik = np.zeros(len(lengths))
    best_score = np.full(len(lengths), -np.inf)
    active = np.arange(len(lengths))
    for k in range(1, len(full_shares) + 1):
        can_improve = (
            upper_bound[active] - k * language_penalty[active] > best_score[active]
        )
        if not can_improve.any():
            break
        active = active[can_improve]
        likelihoods, lengths = _only(can_improve, likelihoods, lengths)
        shares = fit_shares(likelihoods, lengths, ranks[:, active] < k)
        loglik = log_likelihood(likelihoods, lengths, shares)
        improved = loglik - k * language_penalty[active] > best_score[active]
        improved_docs = active[improved]
        best_shares[:, improved_docs], best_loglik[improved_docs] = (
            shares[:, improved],
            loglik[improved],
        )
        best_score[improved_docs] = (
            loglik[improved] - k * language_penalty[improved_docs]
        )
    return best_shares, best_loglik


def _only(
    doc_mask: np.ndarray, likelihoods: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if doc_mask.all():
        return likelihoods, lengths
    return likelihoods.compress(np.repeat(doc_mask, lengths), axis=1), lengths[doc_mask]
