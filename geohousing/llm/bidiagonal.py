"""Singular values and right singular vectors of a small matrix by way of its bidiagonal form.

Householder reflections from both sides leave a matrix B with a diagonal and one line above it.
The dqds transform finds the squares of its singular values one by one from the smallest, each
to nearly full relative precision. A twisted factorisation of B'B - s² for each value s² then
gives its vector directly: solving from both ends toward the row where the ends fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: values closer than this, relatively, have their vectors made orthogonal to one another
CLOSE = 1e-3


def bidiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, the line above it, and the reflections from the right of a square ``matrix``."""
    m, n, right = matrix.astype(float), len(matrix), []

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        u = reflection(m[k:, k])
        m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k < n - 1:
            v = reflection(m[k, k + 1:])
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ v, v)
            right.append(v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform; also its running values d, all positive if ``shift`` is below every value."""
    d, run, q_new, e_new = q[0] - shift, [], [], []
    for i, above in enumerate(e):
        run.append(d)
        q_new.append(d + above)
        ratio = q[i + 1] / q_new[i] if q_new[i] else 0.0
        e_new.append(above * ratio)
        d = d * ratio - shift
    return q_new + [d], e_new, run + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """In falling order, of an upper bidiagonal matrix without zeros in either line."""
    q, e, shifted, found = (diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0, []
    while q:
        if not e or e[-1] <= EPS ** 2 * (shifted + q[-1]) or q[-1] <= EPS ** 2 * shifted:
            found.append(shifted + max(q.pop(), 0.0))
            e = e[:-1]
            continue
        # Without a shift, d gives the diagonal of the inverse, whose sum is at least 1 over the smallest value.
        q, e, d = _step(q, e, 0.0)
        shift = 0.0 if min(d) <= 0 else (1 - 4 * len(q) * EPS) / sum(1 / x for x in d)
        while shift > EPS * shifted:
            q_new, e_new, d = _step(q, e, shift)
            if min(d) >= 0:
                q, e, shifted = q_new, e_new, shifted + shift
                break
            shift /= 4
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, found: list[np.ndarray]) -> np.ndarray:
    """Unit vector of B'B for its eigenvalue ``value``, orthogonal to those of close values in ``found``."""
    n, d, low = len(diagonal), diagonal ** 2, above / diagonal[:-1]
    tiny = EPS ** 2 * d.max()
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / (d[i] * low[i] ** 2 + p[i + 1] or tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    best, most = np.zeros(n), -1.0
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in found:
                z -= (other @ z) * other
        left = np.linalg.norm(z)
        if left > most:
            best, most = z / (left or 1), left
        if most > 0.1:  # numerically equal values need other twists to give other vectors
            break
    return best


def leading_directions(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``wanted`` largest singular values of a square matrix, falling, and their right singular vectors (rows)."""
    diagonal, above, right = bidiagonal_form(matrix)
    n, size = len(diagonal), max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not size:
        return np.zeros(min(wanted, n)), np.eye(n)[:wanted]
    # Changes as small as rounding has made already: no zeros on the diagonal, and independent pieces beside each other.
    diagonal = np.where(np.abs(diagonal) < EPS * size / 8, EPS * size / 8, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(above) < EPS * size / 8) + 1).tolist(), n]
    values = sorted(((value, a, b) for a, b in zip(cuts, cuts[1:])
                     for value in squared_singular_values(diagonal[a:b], above[a:b - 1])), reverse=True)[:wanted]
    vectors = np.zeros((len(values), n))
    for i, (value, a, b) in enumerate(values):
        close = [vectors[j, a:b] for j in range(i) if values[j][1] == a and values[j][0] - value <= CLOSE * values[j][0]]
        vectors[i, a:b] = _twisted(diagonal[a:b], above[a:b - 1], value, close)
    for k in range(len(right) - 1, -1, -1):
        vectors[:, k + 1:] -= 2 * np.outer(vectors[:, k + 1:] @ right[k], right[k])
    return np.array([v for v, _, _ in values]), vectors
