"""Token counts per text under a unigram model, computed by dynamic programming over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens of a batch are therefore
inserted into a trie, each node's forward score is computed once, and a pre-token's count is read from its last node. A
text's count is the sum over its pre-tokens. No shuffle is needed.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wattbook.llm.arrays import lookup_sorted, lengths_to_offsets
from wattbook.llm.batches import byte_view, map_text
from wattbook.llm.words import Words

BYTE_PENALTY = 10.0
_COST_SCALE = 1 << 16
_CHUNK_BYTES = 8 << 20
_DEAD, _ROOT = 0, 1
_SHARED_LEVELS = 256


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary stored as a byte trie. `edges` holds `state * 256 + byte` keys, and `targets` their next states.

    `steps` holds what ending a token in each state adds to a path, as a complex number: the cost in the real part and
    one token in the imaginary part. NumPy compares real parts first, so a plain minimum selects the cheapest path and
    breaks ties by fewest tokens. `joined` flags the byte pairs that are adjacent in any piece.
    """

    edges: np.ndarray
    targets: np.ndarray
    steps: np.ndarray
    joined: np.ndarray

    @classmethod
    def from_pieces(cls, log_probabilities: Mapping[str, float]) -> "UnigramModel":
        """Build the trie, adding byte fallback tokens scored `BYTE_PENALTY` below the least likely piece."""
        fallback_score = min(log_probabilities.values(), default=0.0) - BYTE_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        trie = {}
        costs = {}
        adjacent_pairs = np.zeros(256 * 256, bool)
        for piece, score in pieces.items():
            state = _ROOT
            for byte in piece:
                state = trie.setdefault(state * 256 + byte, len(trie) + _ROOT + 1)
            costs[state] = round(-score * _COST_SCALE) + 1j
            adjacent_pairs[
                [first * 256 + second for first, second in zip(piece, piece[1:])]
            ] = True
        edges, targets = np.array(sorted(trie.items())).T.copy()
        step_costs = np.array(
            [costs.get(state, math.inf) for state in range(len(trie) + _ROOT + 1)],
            complex,
        )
        return cls(edges, targets, step_costs, adjacent_pairs)


def load_sentencepiece_pieces(path: str) -> dict[str, float]:
    """Load a SentencePiece model's non-special pieces and log probabilities, replacing whitespace markers with spaces.

    A BPE model stores ranks instead of probabilities. These are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, np.rint(scores)):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores.tolist())
    }


def count_tokens(
    documents: DataFrame, model: UnigramModel, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the most likely segmentation of the text with a space prepended.

    Ties go to the segmentation with the fewest tokens. A null or empty text has 0 tokens.
    """
    counts = map_text(
        text_column,
        lambda texts: pa.array(_count_tokens_per_text(texts, model)),
        "long",
        _CHUNK_BYTES,
    )
    return documents.withColumn("n_tokens", counts)


def _count_tokens_per_text(texts: pa.Array, model: UnigramModel) -> np.ndarray:
    """Count each text's tokens. Pre-tokens are split only at byte pairs no piece contains, so counts are unaffected."""
    data, offsets = byte_view(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_non_empty)
    breaks = ~model.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    pre_tokens = Words.cut(data, offsets, np.ones(len(data), bool), breaks)
    pre_token_ids, distinct = pre_tokens.numbered()
    return np.diff(
        lengths_to_offsets(_count_tokens_in_trie(distinct, model)[pre_token_ids])[
            lengths_to_offsets(pre_tokens.per_text)
        ]
    )


def _count_tokens_in_trie(pre_tokens: pa.Array, model: UnigramModel) -> np.ndarray:
    """Count the tokens in each pre-token by building a trie level by level and scoring nodes from their parents.

    Each node has one column per candidate start position of its last token. `states` holds that token's state in the
    vocabulary trie, and `forward_costs` holds the cost of the best path up to its start.
    """
    data, offsets = byte_view(pre_tokens)
    lengths = np.diff(offsets)
    counts = np.zeros(len(pre_tokens), np.int64)
    active, node_ids = np.arange(len(pre_tokens)), np.zeros(len(pre_tokens), np.int64)
    states = np.full((1, 1), _ROOT)
    forward_costs = np.zeros((1, 1), complex)
    for depth in range(min(lengths.max(initial=0), _SHARED_LEVELS)):
        child_keys, node_ids = np.unique(
            node_ids * 256 + data[offsets[active] + depth], return_inverse=True
        )
        parent_ids, edge_bytes = np.divmod(child_keys, 256)
        states = states[parent_ids]
        forward_costs = forward_costs[parent_ids]
        live_indices = np.nonzero(states)
        states[live_indices] = lookup_sorted(
            model.edges,
            model.targets,
            states[live_indices] * 256 + edge_bytes[live_indices[0]],
            _DEAD,
        )
        best_costs = (forward_costs + model.steps[states]).min(axis=1)

        is_complete = lengths[active] == depth + 1
        counts[active[is_complete]] = best_costs.imag[node_ids[is_complete]]
        active, node_ids = active[~is_complete], node_ids[~is_complete]
        live_columns = states.any(axis=0)
        states = np.column_stack(
            (np.full(len(best_costs), _ROOT), states[:, live_columns])
        )
        forward_costs = np.column_stack((best_costs, forward_costs[:, live_columns]))
    if len(active):
        suffixes = [
            data[offsets[i] + _SHARED_LEVELS : offsets[i + 1]].tobytes() for i in active
        ]
        counts[active] = list(
            _count_tokens_in_chains(
                suffixes, states[node_ids], forward_costs[node_ids], model
            )
        )
    return counts


def _count_tokens_in_chains(
    suffixes: list[bytes],
    states: np.ndarray,
    forward_costs: np.ndarray,
    model: UnigramModel,
) -> Iterator[int]:
    """Continue the recurrence in plain Python for the trie's deep, unbranched chains, where vectorising would not help."""
    transitions = dict(zip(model.edges.tolist(), model.targets.tolist()))
    step_costs = model.steps.tolist()
    for suffix, *states_and_costs in zip(
        suffixes, states.tolist(), forward_costs.tolist()
    ):
        paths = list(zip(*states_and_costs))
        for byte in suffix:
            paths = [
                (next_state, cost)
                for state, cost in paths
                if (next_state := transitions.get(state * 256 + byte))
            ]
            best_cost = min(
                (cost + step_costs[state] for state, cost in paths),
                key=lambda total: (total.real, total.imag),
            )
            paths.append((_ROOT, best_cost))
        yield int(best_cost.imag)
