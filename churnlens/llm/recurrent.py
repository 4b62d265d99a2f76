"""A gated recurrent language model over word ids, in numpy.

The output is factored: first the class of the next word, then the word in its
class.  Documents run side by side in lanes, window after window; the state is
carried from one window to the next, and errors flow back within a window.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
WINDOW = 32
LANES = 256
#: Log odds are held within this distance of zero, so that their exponentials stay finite.
LARGEST = np.float32(60)


def lanes(docs: list[np.ndarray], width: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """(ids, source): documents laid end to end in ``width`` lanes of about the same length, the longest lane first.

    source is the place of each id among all ids of ``docs``, -1 where a lane has ended.
    """
    width = max(1, min(width, len(docs)))
    sizes = np.array([len(d) for d in docs])
    begin, free, held = np.cumsum(sizes) - sizes, [(0, i) for i in range(width)], [[] for _ in range(width)]
    for d in np.argsort(-sizes, kind="stable").tolist():
        length, lane = heapq.heappop(free)
        held[lane].append(d)
        heapq.heappush(free, (length + int(sizes[d]), lane))
    free.sort(reverse=True)
    ids, source = np.zeros((width, free[0][0]), np.int64), np.full((width, free[0][0]), -1)
    for row, (_, lane) in enumerate(free):
        at = 0
        for d in held[lane]:
            ids[row, at:at + sizes[d]] = docs[d]
            source[row, at:at + sizes[d]] = np.arange(begin[d], begin[d] + sizes[d])
            at += sizes[d]
    return np.ascontiguousarray(ids.T), np.ascontiguousarray(source.T)


def _sigmoid(x: np.ndarray) -> None:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def _choose(odds: np.ndarray, chosen: np.ndarray, learn: bool) -> np.ndarray:
    """Natural log probability of each column's chosen row; when learning, ``odds`` becomes the slope of its negative."""
    np.clip(odds, -LARGEST, LARGEST, out=odds)
    every = np.arange(odds.shape[1])
    found = odds[chosen, every]
    np.exp(odds, out=odds)
    total = np.ones(len(odds), np.float32) @ odds
    if learn:
        odds *= 1 / total
        odds[chosen, every] -= 1
    return found - np.log(total)


class Network:
    """Ids stand in classes of ``members``, by their order.  Id 0 ends a document.

    Arrays hold a row for each part of the state and a column for each word.
    """

    def __init__(self, counts: np.ndarray, members: int, seed: int = 0):
        rnd, h = np.random.default_rng(seed), HIDDEN
        self.members, self.classes = members, len(counts) // members
        inner = (counts + 1.0).reshape(self.classes, members)
        small = lambda *shape: (rnd.standard_normal(shape) * 0.1).astype(np.float32)
        # The last column of "class" and "member" belongs to a constant part of the state.
        self.weights = {"x": small(3 * h, len(counts)), "gates": small(2 * h, h), "new": small(h, h),
                        "class": np.zeros((self.classes, h + 1), np.float32), "member": np.zeros((self.classes, members, h + 1), np.float32)}
        self.weights["class"][:, -1] = np.log(inner.sum(axis=1) / inner.sum())
        self.weights["member"][:, :, -1] = np.log(inner / inner.sum(axis=1, keepdims=True))
        self.grown = {k: np.full_like(w, 1e-4) for k, w in self.weights.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def _output(self, states: np.ndarray, ids: np.ndarray, slopes: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each id, and the error passed back to its state."""
        w, learn, back = self.weights, slopes is not None, None
        kind = (ids // self.members).astype(np.uint16)
        odds = w["class"] @ states
        found = _choose(odds, kind, learn)
        if learn:
            slopes["class"], back = odds @ states.T, w["class"][:, :-1].T @ odds
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(self.classes + 1)).tolist()
        own, odds = np.take(states, order, axis=1), np.empty((self.members, len(ids)), np.float32)
        parts = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        for c, part in parts:
            np.matmul(w["member"][c], own[:, part], out=odds[:, part])
        found[order] += _choose(odds, ids[order] % self.members, learn)
        if learn:
            slopes["member"], inner = np.zeros_like(w["member"]), np.empty((HIDDEN, len(ids)), np.float32)
            for c, part in parts:
                np.matmul(odds[:, part], own[:, part].T, out=slopes["member"][c])
                np.matmul(w["member"][c, :, :-1].T, odds[:, part], out=inner[:, part])
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            back += np.take(inner, place, axis=1)
        return found, back

    def run(self, docs: list[np.ndarray], rate: float = 0.0) -> np.ndarray:
        """Natural log probability of every id of ``docs``, in order; with a ``rate`` the network learns on the way."""
        total = sum(map(len, docs))
        out = np.zeros(total, np.float32)
        if not total:
            return out
        ids, source = lanes(docs)
        before = np.vstack([np.zeros((1, ids.shape[1]), np.int64), ids[:-1]])
        state, h, w = np.zeros((HIDDEN, ids.shape[1]), np.float32), HIDDEN, self.weights
        for start in range(0, len(ids), WINDOW):
            # Lanes that have ended are left out.
            width = int((source[start] >= 0).sum())
            x, where = before[start:start + WINDOW, :width], source[start:start + WINDOW, :width]
            state, real, kept = state[:, :width], where.ravel() >= 0, (x > 0).astype(np.float32)
            old, gates, after = (np.empty((len(x), n, width), np.float32) for n in (h, 3 * h, h))
            for t in range(len(x)):
                state = np.multiply(state, kept[t], out=old[t])  # after an end the state starts anew
                np.take(w["x"], x[t], axis=1, out=gates[t], mode="clip")
                gate, fresh = gates[t, :2 * h], gates[t, 2 * h:]
                gate += w["gates"] @ state
                _sigmoid(gate)
                fresh += w["new"] @ (gate[h:] * state)
                np.tanh(fresh, out=fresh)
                step = fresh - state
                step *= gate[:h]
                state = np.add(state, step, out=after[t])
            slopes: dict | None = {} if rate else None
            states, own = np.ones((h + 1, x.size), np.float32), ids[start:start + WINDOW, :width].ravel()
            states[:h].reshape(h, *x.shape)[:] = after.transpose(1, 0, 2)
            if not real.all():
                states, own = states[:, real], own[real]
            found, error = self._output(states, own, slopes)
            out[where.ravel()[real]] = found
            if rate:
                self._learn(x, old, gates, kept, real, error, slopes, rate)
        return out

    def _learn(self, x, old, gates, kept, real, error, slopes, rate) -> None:
        """Carry the errors back through the window's steps and move the weights (Adagrad)."""
        h, w = HIDDEN, self.weights
        errors, inner, back = np.zeros((h, x.size), np.float32), np.empty_like(gates), np.zeros((h, x.shape[1]), np.float32)
        errors[:, real] = error
        errors = errors.reshape(h, *x.shape)
        new_back, gates_back = w["new"].T.copy(), w["gates"].T.copy()
        held = gates[:, h:2 * h] * old
        for t in range(len(x) - 1, -1, -1):
            (update, reset, new), (d_update, d_reset, d_new) = gates[t].reshape(3, h, -1), inner[t].reshape(3, h, -1)
            back += errors[:, t]
            passed = 1 - update
            np.multiply(back, update, out=d_new)
            d_new *= 1 - new * new
            np.subtract(new, old[t], out=d_update)
            d_update *= update
            d_update *= passed
            d_update *= back
            d_held = new_back @ d_new
            np.multiply(d_held, held[t], out=d_reset)
            d_reset *= 1 - reset
            d_held *= reset
            back *= passed
            back += d_held
            back += gates_back @ inner[t, :2 * h]
            back *= kept[t]
        wide = lambda steps: steps.transpose(1, 0, 2).reshape(steps.shape[1], -1)
        flat, ids = wide(inner), x.ravel()
        slopes["gates"], slopes["new"] = flat[:2 * h] @ wide(old).T, flat[2 * h:] @ wide(held).T
        slopes["x"] = np.stack([np.bincount(ids, row, w["x"].shape[1]) for row in flat]).astype(np.float32)
        for k, slope in slopes.items():
            slope /= np.float32(error.shape[1] ** 0.5)
            self.grown[k] += slope * slope
            w[k] -= np.float32(rate) * slope / np.sqrt(self.grown[k])
