"""A small gated recurrent network that predicts the class of the next word, and the word within its class.

Texts lie side by side in lanes, one after the other, and the network reads
all lanes in step.  Its state is cleared only where a text begins.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
WINDOW = 16  # steps between updates, through which errors are carried back
RATE = 0.01
KEPT = 31_000_000  # bytes; the C library takes no notice of more than 32 MB
ROWS = 256  # words whose scores of all classes are held at once: small enough for the processor's cache


def lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Share texts out to at most ``most`` lanes of similar length, the longest lane first."""
    order = np.argsort(-lengths, kind="stable")
    room: list[list[int]] = [[] for _ in range(min(most, len(order)))]
    filled = np.zeros(len(room), np.int64)
    for text in order.tolist():
        lane = int(filled.argmin())
        room[lane].append(text)
        filled[lane] += lengths[text]
    return [room[i] for i in np.argsort(-filled, kind="stable")]


def log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural log of the softmax of each row at its chosen column; ``scores`` is overwritten."""
    found = scores[np.arange(len(chosen)), chosen]
    np.exp(scores, out=scores)
    return found - np.log(scores @ np.ones(scores.shape[1], scores.dtype))


def share_error(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Gradient of the mean of ``-log_share`` by the scores, in their place."""
    np.exp(scores, out=scores)
    scores /= (scores @ np.full(scores.shape[1], len(chosen), scores.dtype))[:, None]
    scores[np.arange(len(chosen)), chosen] -= 1 / len(chosen)
    return scores


class Steps:
    """Words of texts in the order they are read: step after step, and lane after lane within a step.

    A word is given as ``class * slots + slot``.  Lanes get no longer from left
    to right, so those still running are always the first ones, and nothing is
    held for a lane that has ended, however long the others are.
    """

    def __init__(self, texts: list[np.ndarray], classes: int, slots: int, most: int):
        lengths = np.array(list(map(len, texts)), np.int64)
        shared = lanes(lengths, most)
        totals = np.array([lengths[lane].sum() for lane in shared])
        running = np.searchsorted(-totals, -np.arange(totals[0]), "left")
        self.starts = np.r_[0, np.cumsum(running)]
        self.classes, self.seen, self.slots = (np.empty(self.starts[-1], np.int16) for _ in range(3))
        self.owner = np.empty(self.starts[-1], np.int32)
        for i, lane in enumerate(shared):
            at = self.starts[:totals[i]] + i
            found, slot = np.divmod(np.concatenate([texts[t] for t in lane]), slots)
            before = np.roll(found, 1)
            before[np.cumsum(lengths[lane]) - lengths[lane]] = classes  # a text begins
            self.classes[at], self.slots[at], self.seen[at] = found, slot, before
            self.owner[at] = np.repeat(lane, lengths[lane])
        self.goes_on = (self.seen != classes).astype(np.float32)[:, None]

    def __len__(self) -> int:
        return len(self.starts) - 1

    def span(self, start: int, stop: int) -> slice:
        """Where the words of some steps are."""
        return slice(self.starts[start], self.starts[stop])


class Network:
    """Weights: input by class, state, output and bias of classes, output and bias of each class's words."""

    def __init__(self, classes: int, slots: int, weights: np.ndarray | None = None):
        self.shapes = [(classes + 1, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, classes), (classes,),
                       (classes, HIDDEN, slots), (classes, slots)]
        sizes = [int(np.prod(s)) for s in self.shapes]
        self.cuts = [0, *np.cumsum(sizes).tolist()]
        if weights is None:
            weights = np.random.default_rng(17).normal(0, 0.2, sum(sizes))
            weights[self.cuts[4]:] = 0  # at first the words of a class do not depend on the state
        self.flat = weights.astype(np.float32)
        self.first, self.second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.updates = 0
        # Once a block of this size is freed, the C library keeps the memory of freed arrays for the next ones, instead
        # of getting it from the system for every array.
        np.empty(KEPT, np.uint8)

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        return [flat[i:j].reshape(s) for i, j, s in zip(self.cuts, self.cuts[1:], self.shapes)]

    def run(self, steps: Steps, start: int, stop: int, state: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For every step the state before it, what the way back needs, and the new state."""
        # One gate lies after the other, so that each is worked on in one piece.  sigmoid(x) is (tanh(x / 2) + 1) / 2.
        by_class, by_state = (x.reshape(-1, 3, HIDDEN).transpose(1, 0, 2).copy() for x in self.parts(self.flat)[:2])
        by_class[:2] *= 0.5
        by_state[:2] *= 0.5
        given = by_class.take(steps.seen[steps.span(start, stop)], axis=1)
        trace, done = [], 0
        for t in range(start, stop):
            at = steps.span(t, t + 1)
            n = at.stop - at.start
            before = state[:n] * steps.goes_on[at]
            gates = before @ by_state
            both = gates[:2]
            both += given[:2, done:done + n]
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            keep, read, heard = gates
            new = read * heard
            new += given[2, done:done + n]
            np.tanh(new, out=new)
            state = before - new
            state *= keep
            state += new
            trace.append((before, gates, new, state))
            done += n
        return trace

    def class_scores(self, states: np.ndarray) -> np.ndarray:
        _, _, out, bias, _, _ = self.parts(self.flat)
        scores = states @ out
        scores += bias
        return scores

    def word_scores(self, states: np.ndarray, classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Scores of the words within each row's class; rows are sorted by class, with ``edges`` between them."""
        *_, out, bias = self.parts(self.flat)
        scores = np.empty((len(states), bias.shape[1]), states.dtype)
        met = np.flatnonzero(np.diff(edges))
        for c, i, j in zip(met.tolist(), edges[met].tolist(), edges[met + 1].tolist()):
            np.matmul(states[i:j], out[c], out=scores[i:j])
        scores += bias[classes]
        return scores

    def grouped(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of rows by class, and the edges between classes."""
        return np.argsort(classes, kind="stable"), np.r_[0, np.cumsum(np.bincount(classes, minlength=self.shapes[3][0]))]

    def gradient(self, steps: Steps, trace: list[tuple[np.ndarray, ...]], start: int) -> np.ndarray:
        """Of the mean negative log-probability over the steps of ``trace``."""
        flat = np.zeros_like(self.flat)
        d_class, d_state, d_out, d_bias, d_words, d_word_bias = self.parts(flat)
        _, by_state, out, bias, by_word, _ = self.parts(self.flat)
        before, new, states = (np.concatenate([x[i] for x in trace]) for i in (0, 2, 3))
        keep, read, heard = np.concatenate([x[1] for x in trace], axis=1)
        span = steps.span(start, start + len(trace))
        classes, seen, n = steps.classes[span], steps.seen[span], len(states)
        order, edges = self.grouped(classes)
        sorted_states, sorted_classes = states[order], classes[order]
        met = np.flatnonzero(np.diff(edges))

        # The scores of all classes are the largest array, so biases and sums are applied to what it is multiplied with.
        from_all = np.empty_like(states)
        by_bias = np.exp(bias)
        back_out = out.T * by_bias[:, None]
        for i in range(0, n, ROWS):
            some = sorted_states[i:i + ROWS]
            scores = some @ out
            np.exp(scores, out=scores)
            part = 1 / (n * (scores @ by_bias))
            d_out += (some * part[:, None]).T @ scores
            d_bias += part @ scores
            from_all[i:i + ROWS] = (scores @ back_out) * part[:, None]
        d_out *= by_bias
        d_bias *= by_bias
        d_out[:, met] -= np.add.reduceat(sorted_states, edges[met], axis=0).T / n
        d_bias -= np.diff(edges) / n
        from_all -= (out.T / n)[sorted_classes]

        wrong = share_error(self.word_scores(sorted_states, sorted_classes, edges), steps.slots[span][order])
        from_words = np.empty_like(states)
        d_word_bias[met] = np.add.reduceat(wrong, edges[met], axis=0)
        for c, i, j in zip(met.tolist(), edges[met].tolist(), edges[met + 1].tolist()):
            np.matmul(sorted_states[i:j].T, wrong[i:j], out=d_words[c])
            np.matmul(wrong[i:j], by_word[c].T, out=from_words[i:j])
        back = np.empty_like(states)
        back[order] = from_all + from_words

        # By how much an error of the new state counts for what goes into the gates, from the class and from the state.
        by_keep = (before - new) * keep * (1 - keep)
        by_new = (1 - keep) * (1 - new * new)
        by_heard = by_new * read
        by_read = by_heard * heard * (1 - read)
        goes_on = steps.goes_on[span]
        kept = np.stack([by_keep, by_read, by_heard], axis=1)
        kept *= goes_on[:, None]
        keep = keep * goes_on
        later, end = back[:0], n
        for *_, state in reversed(trace):
            at = slice(end - len(state), end)
            end = at.start
            now = back[at]
            now[:len(later)] += later
            kept[at] *= now[:, None]
            later = kept[at].reshape(len(now), -1) @ by_state.T
            later += now * keep[at]
        d_state += before.T @ kept.reshape(n, -1)
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(seen[order]) != 0])
        given = np.concatenate([by_keep * back, by_read * back, by_new * back], axis=1)
        d_class[seen[order][first]] = np.add.reduceat(given[order], first, axis=0)
        return flat

    def learn(self, steps: Steps) -> None:
        """One pass over the texts, with an update (Adam) after every window."""
        state = np.zeros((steps.starts[1], HIDDEN), np.float32)
        for start in range(0, len(steps), WINDOW):
            trace = self.run(steps, start, min(start + WINDOW, len(steps)), state)
            state = trace[-1][-1]
            slope = self.gradient(steps, trace, start)
            self.updates += 1
            self.first += 0.1 * (slope - self.first)
            self.second += 0.01 * (slope * slope - self.second)
            size = np.sqrt(self.second / (1 - 0.99**self.updates)) + 1e-8
            self.flat -= np.float32(RATE / (1 - 0.9**self.updates)) * self.first / size

    def score(self, steps: Steps, texts: int) -> np.ndarray:
        """Natural log-probability of every whole text: of the classes, and of the words within them."""
        total = np.zeros(texts)
        state = np.zeros((steps.starts[1], HIDDEN), np.float32)
        for start in range(0, len(steps), 4 * WINDOW):
            stop = min(start + 4 * WINDOW, len(steps))
            trace = self.run(steps, start, stop, state)
            state = trace[-1][-1]
            span = steps.span(start, stop)
            order, edges = self.grouped(steps.classes[span])
            states, classes = np.concatenate([x[-1] for x in trace])[order], steps.classes[span][order]
            found = np.concatenate([log_share(self.class_scores(states[i:i + ROWS]), classes[i:i + ROWS])
                                    for i in range(0, len(states), ROWS)])
            found += log_share(self.word_scores(states, classes, edges), steps.slots[span][order])
            total += np.bincount(steps.owner[span][order], found, texts)
        return total
