"""A fixed piece vocabulary as a double-array trie, and all its matches over a buffer at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: How sentencepiece writes a space inside its pieces.
MARKER = "▁".encode()
#: No UTF-8 text holds these bytes: one ends a unit, the other stands for a marker that the text itself holds.
END, OWN_MARKER = b"\xff", b"\xfe"

#: Bytes of the UTF-8 character that a byte begins; 0 inside a character and at the end of a unit.
_WIDTH = np.array([1] * 128 + [0] * 64 + [2] * 32 + [3] * 16 + [4] * 8 + [1] * 7 + [0], np.int32)


@dataclass
class Pieces:
    """``base``, ``check`` and ``value`` are the double array; ``value`` is a piece ID or -1.

    ``scores`` are log probabilities by ID, ``byte_ids`` the fallback pieces by byte value and
    ``surface`` the bytes that each ID decodes to.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    longest: int
    scores: np.ndarray
    byte_ids: np.ndarray
    surface: list[bytes]

    @property
    def unknown_score(self) -> float:
        """Score of a character without a piece of its own, as sentencepiece sets it."""
        return float(self.scores[np.isfinite(self.scores)].min()) - 10.0


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, value) of a trie over ``keys``.

    From state ``s`` the byte ``b`` leads to ``base[s] + b`` if ``check`` there names ``s``.
    """
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, value in keys.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = value
    taken = bytearray(256 * len(children) + 512)
    taken[0] = 1
    base, placed, free = [0] * len(children), [(0, 0, -1)], 1
    for node, state, _ in placed:
        if not children[node]:
            continue
        least = min(children[node])
        free = taken.find(0, free)
        slot = taken.find(0, max(free, least + 1))
        while any(taken[slot - least + b] for b in children[node]):
            slot = taken.find(0, slot + 1)
        base[node] = slot - least
        for b, child in children[node].items():
            taken[base[node] + b] = 1
            placed.append((child, base[node] + b, state))
    nodes, states, parents = np.array(placed).T
    out = np.zeros(states.max() + 257, np.int32), np.full(states.max() + 257, -1, np.int32), np.full(states.max() + 257, -1, np.int32)
    for array, values in zip(out, (np.array(base)[nodes], parents, np.array(ends)[nodes]), strict=True):
        array[states] = values
    return out


def load_pieces(model_file: str) -> Pieces:
    """Read a sentencepiece model file.

    A model of merges has ranks in place of scores.  They become log probabilities by Zipf's
    law: the piece of rank r is taken to be as likely as 1/r.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    kind = type(proto.pieces[0])
    scores = np.full(len(proto.pieces), -np.inf)
    keys, surface, byte_ids = {}, [], np.full(256, -1, np.int32)
    for i, p in enumerate(proto.pieces):
        surface.append(b"")
        if p.type in (kind.NORMAL, kind.USER_DEFINED):
            key = p.piece.encode()
            keys[key], scores[i], surface[i] = i, p.score, key.replace(MARKER, b" ")
        elif p.type == kind.BYTE:
            byte_ids[int(p.piece[1:-1], 16)] = i
            surface[i] = bytes([int(p.piece[1:-1], 16)])
    if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
        rank = 1 - scores
        scores = -np.log(rank) - np.log(np.sum(1 / rank))
    return Pieces(*double_array(keys), max(map(len, keys)), scores, byte_ids, surface)


def all_matches(pieces: Pieces, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, piece ID) of every piece at every place of ``data``, shorter ones first.

    The walk goes down the trie from all places together, one byte deeper in each step.
    """
    data = np.concatenate([data, np.full(pieces.longest + 1, 255, np.uint8)])
    at, state = np.flatnonzero(_WIDTH[data]).astype(np.int32), 0
    starts, lengths, ids = [], [], []
    for depth in range(1, pieces.longest + 1):
        to = pieces.base[state] + data[at + (depth - 1)]
        ok = pieces.check[to] == state
        at, state = at[ok], to[ok]
        if not len(at):
            break
        hit = pieces.value[state] >= 0
        starts.append(at[hit])
        lengths.append(np.full(int(hit.sum()), depth, np.int32))
        ids.append(pieces.value[state[hit]])
    return tuple(np.concatenate([np.zeros(0, np.int32), *x]) for x in (starts, lengths, ids))


@dataclass
class Lattice:
    """Units laid end to end with all pieces that match inside them.

    Edges (``start``, ``length``, ``piece``) come in steps: those of one step start equally far
    into their units and have one length, so no two of them end at the same place.
    """

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


def lattice(pieces: Pieces, units: list[bytes]) -> Lattice:
    """The lattice of ``units``; a character without a piece of its own gets an edge with piece -1."""
    data = np.frombuffer(END.join(units) + END, np.uint8)
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    start, length, piece = all_matches(pieces, data)
    lead = np.flatnonzero(_WIDTH[data])
    covered = np.zeros(len(data), bool)
    covered[start[_WIDTH[data[start]] == length]] = True
    missing = lead[~covered[lead]]
    start, length = np.concatenate([start, missing]), np.concatenate([length, _WIDTH[data[missing]]])
    piece = np.concatenate([piece, np.full(len(missing), -1, np.int32)])
    key = (start - np.repeat(first, sizes + 1)[start]) * 64 + length
    key = key.astype(np.min_scalar_type(key.max(initial=0)))  # small keys sort much faster
    order = np.argsort(key, kind="stable")
    key = key[order]
    steps = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]]) if len(key) else np.zeros(1, np.int64)
    return Lattice(data, first, last, start[order], length[order], piece[order], steps)
