"""Gumbel top-k sampling of one text's lattice paths, using A* search on perturbed scores.

Adding independent Gumbel noise to every path's log-probability and taking the top k is equivalent to
sampling k paths without replacement (Kool, van Hoof and Welling, 2019). There are too many paths to
enumerate, so the noise is sampled top-down (Maddison, Tarlow and Minka, 2014): the maximum perturbed score
in a set of paths is a Gumbel variable located at the set's log-probability, truncated at the parent set's
maximum. The lattice gives these probabilities exactly, so the search never expands a set unnecessarily.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from random import Random

import numpy as np

from farelane.llm.pieces.lattice import NO_EDGE, Lattice


@dataclass(slots=True)
class Sample:
    """A sampled path of lattice edges, with its log-probability and perturbed score."""

    edges: np.ndarray
    log_prob: float
    perturbed: float


@dataclass(slots=True)
class _BranchCandidates:
    """The paths that extend ``prefix`` with one of ``edges``. ``log_prob`` is the prefix's log-probability."""

    prefix: np.ndarray
    log_prob: float
    edges: list[int]


@dataclass(slots=True)
class _DeviationCandidates:
    """The paths that first deviate from ``path`` at a step in ``[first, stop)``.

    ``surprisals`` holds the negative log-probability of each prefix of the path.
    """

    path: np.ndarray
    surprisals: np.ndarray
    first: int
    stop: int


class GumbelSearch:
    """A best-first search whose priority queue holds disjoint sets covering all paths not yet sampled."""

    def __init__(self, lattice: Lattice, piece_sizes: np.ndarray, rng: Random):
        self._lattice = lattice
        self._piece_sizes = piece_sizes
        self._random = rng
        self._agenda: list[
            tuple[float, int, _BranchCandidates | _DeviationCandidates]
        ] = []
        self._tickets = count()

    def top(self, rollouts: Sequence[np.ndarray]) -> tuple[list[Sample], float]:
        """Return up to one sample per rollout, best first, and the highest perturbed score of any unsampled path.

        Each rollout is an independent random path from :meth:`Lattice.dive`, used to complete one sample.
        """
        empty_path = np.empty(0, np.int32)
        if not len(rollouts[0]):
            return [Sample(empty_path, 0.0, self._gumbel(0.0, math.inf))], -math.inf
        self._push_fork(
            _BranchCandidates(
                empty_path, 0.0, self._edges_from(self._lattice.source[rollouts[0][0]])
            ),
            math.inf,
        )
        samples = []
        while self._agenda and len(samples) < len(rollouts):
            neg_score, _, candidates = heapq.heappop(self._agenda)
            branch = (
                self._narrow(candidates, -neg_score)
                if isinstance(candidates, _DeviationCandidates)
                else candidates
            )
            samples.append(self._complete(branch, -neg_score, rollouts[len(samples)]))
        return samples, -self._agenda[0][0] if self._agenda else -math.inf

    def _narrow(
        self, deviations: _DeviationCandidates, score: float
    ) -> _BranchCandidates:
        """Sample the step where the best candidate deviates and return its branch. Requeue earlier and later deviations."""
        path = deviations.path
        surprisals = deviations.surprisals
        low = surprisals.item(deviations.first)
        high = surprisals.item(deviations.stop)
        sampled_surprisal = low - math.log1p(
            self._random.random() * math.expm1(low - high)
        )
        step = (
            bisect_right(
                surprisals,
                min(sampled_surprisal, math.nextafter(high, low)),
                deviations.first,
                deviations.stop,
            )
            - 1
        )
        self._push_detours(
            _DeviationCandidates(path, surprisals, deviations.first, step), score
        )
        self._push_detours(
            _DeviationCandidates(path, surprisals, step + 1, deviations.stop), score
        )
        alternative_edges = self._edges_from(self._lattice.source[path[step]])
        alternative_edges.remove(path.item(step))
        return _BranchCandidates(path[:step], -surprisals.item(step), alternative_edges)

    def _complete(
        self, branch: _BranchCandidates, score: float, rollout: np.ndarray
    ) -> Sample:
        """Sample a branch's best path by taking random edges until it joins the rollout, then following the rollout."""
        lattice = self._lattice
        sampled_edges = [self._draw(branch.edges)]
        position = (
            self._piece_sizes[lattice.piece[branch.prefix]].sum()
            + self._piece_sizes[lattice.piece[sampled_edges[0]]]
        )
        while position < len(rollout) and rollout[position] == NO_EDGE:
            sampled_edges.append(
                self._draw(self._edges_from(lattice.target[sampled_edges[-1]]))
            )
            position += self._piece_sizes[lattice.piece[sampled_edges[-1]]]
        suffix = rollout[position:]
        path = np.concatenate(
            [branch.prefix, sampled_edges, suffix.compress(suffix != NO_EDGE)]
        )
        surprisals = np.zeros(len(path) + 1)
        np.cumsum(-lattice.log_step[path], out=surprisals[1:])
        self._push_fork(
            _BranchCandidates(
                branch.prefix,
                branch.log_prob,
                [edge for edge in branch.edges if edge != sampled_edges[0]],
            ),
            score,
        )
        self._push_detours(
            _DeviationCandidates(path, surprisals, len(branch.prefix) + 1, len(path)),
            score,
        )
        return Sample(path, -surprisals.item(-1), score)

    def _push_fork(self, branch: _BranchCandidates, upper_bound: float) -> None:
        self._push(
            branch, branch.log_prob, sum(self._probabilities(branch.edges)), upper_bound
        )

    def _push_detours(
        self, deviations: _DeviationCandidates, upper_bound: float
    ) -> None:
        low = deviations.surprisals.item(deviations.first)
        high = deviations.surprisals.item(deviations.stop)
        self._push(deviations, -low, -math.expm1(low - high), upper_bound)

    def _push(
        self,
        candidates: _BranchCandidates | _DeviationCandidates,
        prefix_log_prob: float,
        conditional_prob: float,
        upper_bound: float,
    ) -> None:
        if conditional_prob > 0:
            score = self._gumbel(
                prefix_log_prob + math.log(conditional_prob), upper_bound
            )
            heapq.heappush(self._agenda, (-score, next(self._tickets), candidates))

    def _gumbel(self, location: float, upper_bound: float) -> float:
        """Sample from a Gumbel distribution at ``location``, truncated at ``upper_bound``."""
        untruncated = location - math.log(max(self._random.expovariate(), math.ulp(0)))
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _draw(self, edges: list[int]) -> int:
        cumulative_probs = list(accumulate(self._probabilities(edges)))
        return edges[
            bisect_right(
                cumulative_probs,
                self._random.random() * cumulative_probs[-1],
                hi=len(edges) - 1,
            )
        ]

    def _probabilities(self, edges: list[int]) -> list[float]:
        return [math.exp(self._lattice.log_step.item(edge)) for edge in edges]

    def _edges_from(self, node: int) -> list[int]:
        first_edge = self._lattice.first_edge.item(node)
        return list(range(first_edge, first_edge + self._lattice.degree.item(node)))


def log_inclusion(log_prob: float, threshold: float) -> float:
    """Return the log-probability that a path is sampled, i.e. that its perturbed score exceeds ``threshold``."""
    margin = log_prob - threshold
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
