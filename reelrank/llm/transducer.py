"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where it is common to all words using that arc. The
remaining output is then independent of the word's prefix, so words share suffix states as well as
prefix states. The automaton is serialised as one flat array that can be used directly from a
memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import Lists, lengths_to_bounds, from_binary, take_lists

# End-of-word sentinel. This byte never occurs in valid UTF-8.
_WORD_END = b"\xff"
_FINAL = 0
_LABELS = 256
_NUMBER = np.dtype("<i8")


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile `entries` to bytes: root, arc count, arc keys, targets, output bounds and outputs."""
    states: dict[tuple, int] = {(): _FINAL}

    def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            words, lambda word: word[depth : depth + 1] or _WORD_END
        ):
            group = list(group)
            prefix = commonprefix([tuple(entries[word]) for word in group])
            target = (
                _FINAL
                if label == _WORD_END
                else build_state(group, depth + 1, len(prefix))
            )
            arcs.append((ord(label), prefix[n_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(sorted(entries, key=lambda word: word + _WORD_END), 0, 0)
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [output for arcs in states for _, output, _ in arcs]
    bounds = lengths_to_bounds(np.fromiter(map(len, outputs), np.int64)).tolist()
    values = [root, len(keys), *keys, *targets, *bounds, *chain.from_iterable(outputs)]
    return np.array(values, _NUMBER).tobytes()


class Transducer:
    """A zero-copy view of a compiled transducer."""

    def __init__(self, compiled: bytes | pa.Buffer):
        values = np.frombuffer(compiled, _NUMBER)
        self._root, self.n_arcs = values[:2].tolist()
        splits = [self.n_arcs, 2 * self.n_arcs, 3 * self.n_arcs + 1]
        self._keys, self._targets, self._bounds, self._outputs = np.split(
            values[2:], splits
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Lists]:
        """Return a mask of the known words and their token ids, using a vectorised traversal."""
        terminated = pc.binary_join_element_wise(
            words.cast(pa.binary()), b"", _WORD_END
        )
        labels, bounds = from_binary(terminated)
        arcs = np.full(len(labels), -1)
        positions = bounds[:-1] if self.n_arcs else bounds[:0]
        states = np.full(len(positions), self._root)
        while len(positions):
            keys = states * _LABELS + labels[positions]
            candidates = np.minimum(np.searchsorted(self._keys, keys), self.n_arcs - 1)
            has_arc = self._keys[candidates] == keys
            states = self._targets[candidates]
            arcs[positions[has_arc]] = candidates[has_arc]
            is_active = has_arc & (states != _FINAL)
            positions = positions[is_active] + 1
            states = states[is_active]

        is_known = arcs[bounds[1:] - 1] >= 0
        paths, path_bounds = take_lists(arcs, bounds, np.flatnonzero(is_known))
        token_ids, arc_bounds = take_lists(self._outputs, self._bounds, paths)
        return is_known, (token_ids, arc_bounds[path_bounds])
