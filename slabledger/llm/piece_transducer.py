"""SentencePiece encoding with weighted finite-state transducers over UTF-8 bytes.

Encoding is the shortest path, in the tropical semiring (min, +), through

    text o normaliser o pieces [o merge order]

`pieces` is the closure of the vocabulary trie, with a fallback arc for each character that has no
piece. A unigram model weights each piece by its negative log probability. BPE scores are ranks, so
summing them is meaningless. Instead, a sequence is the BPE encoding if and only if every adjacent
pair of pieces stays unmerged when encoded on its own (Berglund and van der Merwe, 2023). So
`merge order` gives such pairs weight 0 and all others infinity, and the only finite path is the BPE
output.

Composition is lazy and vectorised over all texts in a block.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from slabledger.llm import blocks
from slabledger.llm.piece_model import PieceType, PieceModel

# SentencePiece's whitespace marker. Replaced here by a plain space, which is one byte, not three.
SPACE_SYMBOL = "▁"
_UNKNOWN_PENALTY = 10
_CACHE_SLOTS = 2_097_143


class Trie:
    """A deterministic acceptor of byte strings, each identified by its index in `words`."""

    def __init__(self, words: Sequence[bytes]):
        transitions, final_states = {}, []
        for word in words:
            state = 0
            for byte in word:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            final_states.append(state)
        self._arcs = pd.Index(np.fromiter(transitions, np.int64, len(transitions)))
        self._word = np.full(len(transitions) + 1, -1, np.int32)
        self._word[final_states] = np.arange(len(words))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and word index of every match in the input, shortest first."""
        results = [np.empty((3, 0), np.int32)]
        ends, states = starts, np.zeros_like(starts)
        while len(starts):
            states = self._arcs.get_indexer(states << 8 | data[ends]) + 1
            ends = ends + 1
            hits = np.flatnonzero(self._word[states] >= 0)
            results.append(
                np.array([starts[hits], ends[hits], self._word[states[hits]]], np.int32)
            )
            active = np.flatnonzero((states > 0) & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            states = states[active]
        return np.concatenate(results, axis=1)


class Normaliser:
    """Unweighted transducer that rewrites leftmost-longest matches and normalises spaces."""

    def __init__(self, model: PieceModel):
        self._rules = Trie(list(model.rewrites))
        self._replacements = pa.array(list(model.rewrites.values()), pa.large_binary())
        self._add_prefix = model.add_dummy_prefix
        self._tidy = model.remove_extra_spaces

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts for tokenisation. Null is treated as an empty string."""
        texts = texts.cast(pa.large_string()).fill_null("")
        is_empty = pc.equal(texts, "")
        if len(self._replacements):
            texts = self._rewritten(texts)
        if self._tidy:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._add_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        texts = pc.replace_substring(texts, SPACE_SYMBOL, " ")
        return pc.utf8_rtrim(texts, " ") if self._tidy else texts

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        data, offsets = blocks.to_utf8_buffers(texts)
        starts, ends, rules = self._rules.matches(
            data, *_find_char_boundaries(data, offsets)
        ).tolist()
        longest_matches = dict(zip(starts, zip(ends, rules, strict=True), strict=True))
        pending = sorted(longest_matches, reverse=True)
        raw = data.tobytes()
        rewritten = []
        for pos, limit in pairwise(offsets.tolist()):
            parts = []
            while pending and pending[-1] < limit:
                if (start := pending.pop()) >= pos:
                    end, rule = longest_matches[start]
                    parts += raw[pos:start], self._replacements[rule].as_py()
                    pos = end
            rewritten.append(b"".join([*parts, raw[pos:limit]]))
        return pa.array(rewritten, pa.large_string())


class BpeAcceptor:
    """Acceptor of the piece sequences that BPE can produce. Its state is the last piece read.

    For each piece, it stores the ranks of the merges that build it and the first and last subpieces
    before each merge. Replaying these for two adjacent pieces shows whether a merge across their
    boundary would happen first.
    """

    def __init__(self, ids: dict[str, int], ranks: np.ndarray):
        shape = (len(ranks), max(map(len, ids), default=1))
        self._steps = np.full(shape, np.inf, np.float32)
        self._first = np.full(shape, -1, np.int32)
        self._last = np.full(shape, -1, np.int32)
        self.buildable = {
            text: i for text, i in ids.items() if self._build(text, ids, ranks)
        }
        merge_ranks = {
            ids[text[:split]] << 32 | ids[text[split:]]: ranks[piece_id]
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._joins = pd.Index(np.fromiter(merge_ranks, np.int64, len(merge_ranks)))
        self._join_ranks = np.array([*merge_ranks.values(), np.inf], np.float32)
        self._expanded = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece may follow its `left`. Results are cached by hash."""
        if self._expanded is None:
            self._expanded = np.full(_CACHE_SLOTS, -1, np.int64)
        pairs = left.astype(np.int64) << 32 | right
        entries = self._expanded[pairs % _CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            codes, new_pairs = pd.factorize(pairs[cache_misses])
            new_entries = new_pairs << 1 | self._stay_apart(
                new_pairs >> 32, new_pairs & 0xFFFFFFFF
            )
            self._expanded[new_pairs % _CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[codes]
        return (entries & 1).astype(bool)

    def _build(self, text: str, ids: dict[str, int], ranks: np.ndarray) -> bool:
        piece_id, parts = ids[text], list(text)
        for step in range(len(text)):
            self._first[piece_id, step] = ids.get(parts[0], -1)
            self._last[piece_id, step] = ids.get(parts[-1], -1)
            candidates = enumerate(a + b for a, b in pairwise(parts))
            merges = [
                (ranks[ids[merged]], pos) for pos, merged in candidates if merged in ids
            ]
            if not merges:
                break
            self._steps[piece_id, step], pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_unmerged = np.ones(len(left), bool)
        active = np.arange(len(left))
        i = j = np.zeros(len(left), np.int64)
        while len(active):
            left_ids, right_ids = left[active], right[active]
            boundary_pairs = (
                self._last[left_ids, i].astype(np.int64) << 32
                | self._first[right_ids, j]
            )
            boundary_rank = self._join_ranks[self._joins.get_indexer(boundary_pairs)]
            left_rank = self._steps[left_ids, i]
            right_rank = self._steps[right_ids, j]
            # Break rank ties in favour of the leftmost merge.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_unmerged[active[is_merged]] = False
            is_pending = ~is_merged & (np.minimum(left_rank, right_rank) < np.inf)
            active = active[is_pending]
            i = (i + (left_rank <= right_rank))[is_pending]
            j = (j + (left_rank > right_rank))[is_pending]
        return is_unmerged


class PieceTransducer:
    """Transducer that encodes texts as piece ids."""

    def __init__(self, model: PieceModel):
        ids_by_kind = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_kind[piece.kind][piece.text.replace(SPACE_SYMBOL, " ")] = piece_id
        ids, byte_ids = ids_by_kind[PieceType.NORMAL], ids_by_kind[PieceType.BYTE]
        (self._unknown,) = ids_by_kind[PieceType.UNKNOWN].values()
        self._byte_ids = np.array(
            [byte_ids[f"<0x{b:02X}>"] for b in range(256) if byte_ids]
        )
        self._normaliser = Normaliser(model)
        self._weights = -np.array([piece.score for piece in model.pieces], np.float32)
        self._order = BpeAcceptor(ids, self._weights) if model.is_bpe else None
        if self._order:
            ids, self._weights = self._order.buildable, np.zeros_like(self._weights)
        self._ids = np.array(list(ids.values()), np.int32)
        self._weights[self._unknown] = (
            self._weights[self._ids].max(initial=0) + _UNKNOWN_PENALTY
        )
        self._trie = Trie([text.encode() for text in ids])
        # Adjacent byte pairs that can occur inside a piece or a multi-byte character.
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for pair in {pair for text in ids for pair in pairwise(text.encode())}:
            self._spanned[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids on each text's shortest path.

        Every path must pass through each position that no piece spans. The texts are split at those
        positions into segments, roughly words, and each distinct segment is encoded once.
        """
        data, offsets = blocks.to_utf8_buffers(self._normaliser.apply(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = blocks.from_utf8_buffers(data, boundaries).dictionary_encode()
        paths = self._shortest_paths(segments.dictionary).take(segments.indices)
        ids = paths.values
        id_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        if not len(self._byte_ids):
            ids, id_offsets = self._unknown_runs_merged(ids.to_numpy(), id_offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and piece id of every arc. Fallback arcs use the unknown piece."""
        starts, limits = _find_char_boundaries(data, offsets)
        arcs = self._trie.matches(data, starts, limits)
        arcs[2] = self._ids[arcs[2]]
        character_end = np.zeros(len(data), np.int32)
        character_end[starts] = np.append(starts[1:], len(data))
        character_end[arcs[0, character_end[arcs[0]] == arcs[1]]] = 0
        unmatched_starts = np.flatnonzero(character_end)
        fallback_arcs = [
            unmatched_starts,
            character_end[unmatched_starts],
            np.full_like(unmatched_starts, self._unknown),
        ]
        return np.concatenate([arcs, np.array(fallback_arcs, np.int32)], axis=1)

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = blocks.to_utf8_buffers(segments)
        arcs = self._lattice(data, offsets)
        depth = (np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets)))[
            arcs[0]
        ]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        # Viterbi state per position: best cost, last piece and a backpointer to that piece's start.
        cost = np.full(len(data) + 1, np.inf, np.float32)
        last_piece, backpointer = np.zeros((2, len(data) + 1), np.int32)
        level_offsets = np.append(blocks.find_run_starts(depth[order]), len(order))
        for level, (low, high) in enumerate(pairwise(level_offsets)):
            starts, ends, pieces = arcs[:, order[low:high]]
            path_cost = self._weights[pieces] + (cost[starts] if level else 0)
            is_better = path_cost < cost[ends]
            if level and self._order:
                is_better &= self._order.allows(last_piece[starts], pieces)
            ends = ends[is_better]
            cost[ends], last_piece[ends], backpointer[ends] = (
                path_cost[is_better],
                pieces[is_better],
                starts[is_better],
            )

        on_path = np.zeros(len(data) + 1, bool)
        on_path[offsets] = True
        ends = offsets[1:]
        while len(ends):
            ends = backpointer[ends]
            ends = ends[~on_path[ends]]
            on_path[ends] = True
        ends = np.flatnonzero(on_path)[1:]
        return self._outputs(data, backpointer[ends], ends, last_piece[ends], offsets)

    def _outputs(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.ListArray:
        """Return the ids on each segment's path, applying byte fallback if the model has it."""
        if len(self._byte_ids):
            counts = np.where(pieces == self._unknown, ends - starts, 1)
            starts = blocks.concat_ranges(starts, counts)
            pieces = np.repeat(pieces, counts)
            pieces = np.where(
                pieces == self._unknown, self._byte_ids[data[starts]], pieces
            )
        id_offsets = np.searchsorted(starts, offsets)
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), pieces.astype(np.int32)
        )

    def _unknown_runs_merged(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[id_offsets] = True
        keep_indices = np.flatnonzero(keep_mask[:-1])
        return ids[keep_indices], np.searchsorted(keep_indices, id_offsets)


def _find_char_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's start offset and the end offset of the text that contains it."""
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    return starts, np.repeat(offsets[1:], np.diff(offsets))[starts]
