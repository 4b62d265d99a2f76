"""Largest eigenvalues and eigenvectors of integer matrices, from the exact characteristic polynomial.

The polynomial of a symmetric matrix without negative eigenvalues has only
real roots, so the signs of its coefficients, shifted by t, count the roots
above t without any error.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

#: Eigenvalues are found to 2**-BITS; those that agree that far count as one of higher multiplicity.
BITS = 128


def is_prime(n: int) -> bool:
    """For n up to 3.4e14."""
    if n < 18:
        return n in (2, 3, 5, 7, 11, 13, 17)
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return n % 2 == 1 and all(
        pow(b, odd, n) == 1 or any(pow(b, odd << i, n) == n - 1 for i in range(twos)) for b in (2, 3, 5, 7, 11, 13, 17))


def primes_for(trace: int, size: int) -> list[int]:
    """Primes below 2**31 whose product exceeds twice any coefficient of the polynomial.

    The coefficients' absolute values add up to the product of 1 + e over the
    eigenvalues e, which is largest when these are equal.
    """
    bits, found, p = size * math.log2(2 + trace // size) + 2, [], 2 ** 31 - 1
    while bits > 0:
        if is_prime(p):
            found.append(p)
            bits -= math.log2(p)
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo the prime ``p`` < 2**31, the constant first.

    The matrix is brought to Hessenberg form by similar steps of elimination.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for j in range(n - 2):
        below = np.flatnonzero(h[j + 1:, j])
        if not len(below):
            continue
        i, k = j + 1 + below[0], j + 1
        h[[i, k]] = h[[k, i]]
        h[:, [i, k]] = h[:, [k, i]]
        factor = h[k + 1:, j] * pow(int(h[k, j]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k rows and columns.
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    weight = np.zeros(n, np.int64)
    for k in range(n):
        weight[k] = 1  # weight[i]: product of the entries below the diagonal from column i to k
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - ((h[:k + 1, k] * weight[:k + 1] % p)[:, None] * found[:k + 1] % p).sum(axis=0)) % p
        if k + 1 < n:
            weight[:k + 1] = weight[:k + 1] * h[k + 1, k] % p
    return found[n]


def joined_residues(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers of least size with these ``residues``, a row for each prime (Chinese remainders)."""
    product = math.prod(primes)
    parts = [product // p * pow(product // p, -1, p) for p in primes]
    found = [sum(int(r) * part for r, part in zip(column, parts)) % product for column in residues.T]
    return [c - product if 2 * c > product else c for c in found]


def _roots_above(coefficients: list[int], place: int, scale: int) -> int:
    """How many roots exceed place / 2**scale."""
    if scale < 0:
        place, scale = place << -scale, 0
    top = len(coefficients) - 1
    c = [x << scale * (top - i) for i, x in enumerate(coefficients)]
    for start in range(top):
        for i in range(top - 1, start - 1, -1):
            c[i] += place * c[i + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _odd_above(coefficients: list[int], place: int, scale: int) -> bool:
    """Is the number of roots above place / 2**scale odd?  (It is the sign there.)"""
    if scale < 0:
        place, scale = place << -scale, 0
    value = 0
    for i, c in enumerate(reversed(coefficients)):
        value = value * place + (c << scale * i)
    return value < 0


def largest_roots(coefficients: list[int], count: int) -> list[tuple[int, int, int]]:
    """The ``count`` largest positive roots, falling: (place, scale, multiplicity).

    The roots are all real and none is negative.  Each one lies between place
    and place + 1, over 2**scale, with 64 or more bits known.
    """
    zeros = next(i for i, c in enumerate(coefficients) if c)
    c = coefficients[zeros:]
    if len(c) == 1:
        return []
    scale = -(-c[-2]).bit_length()
    # Intervals still to be looked at, the highest last: place, scale, roots above the lower and the upper end.
    todo, found = [(0, scale, len(c) - 1, 0)], []
    while todo and sum(m for *_, m in found) < count:
        place, scale, low, high = todo.pop()
        if low == high:
            continue
        if scale >= BITS and place.bit_length() >= 64:
            found.append((place, scale, low - high))
            continue
        middle = 2 * place + 1
        if low - high == 1:
            above = high + (_odd_above(c, middle, scale + 1) != (high % 2 == 1))
        else:
            above = _roots_above(c, middle, scale + 1)
        todo += [(middle - 1, scale + 1, low, above), (middle, scale + 1, above, high)]
    return found


def eigenvectors(matrix: np.ndarray, place: int, scale: int, multiplicity: int) -> tuple[Decimal, list[list[float]]]:
    """The eigenvalue in an interval of ``largest_roots``, and unit eigenvectors at right angles to each other.

    Solving with the matrix less nearly its eigenvalue leaves what that
    matrix sends to zero; the digits kept allow for what elimination loses.
    """
    n = len(matrix)
    with localcontext() as context:
        context.prec = 40 + int(0.7 * (scale + max(place.bit_length() - scale, 0) + sum(abs(int(x)) for x in matrix.diagonal()).bit_length()))
        value = Decimal(2 * place + 1) / Decimal(2) ** (scale + 1)
        a = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        a[np.arange(n), np.arange(n)] -= value
        order = np.arange(n)
        for j in range(n - 1):
            best = j + max(range(n - j), key=lambda i: abs(a[j + i, j]))
            a[[j, best]], order[[j, best]] = a[[best, j]], order[[best, j]]
            a[j + 1:, j] /= a[j, j]
            a[j + 1:, j + 1:] -= a[j + 1:, j, None] * a[j, j + 1:]
        found: list[np.ndarray] = []
        for which in range(multiplicity):
            v = np.array([Decimal(1 + (i * (2 * which + 3) + which) % 7) for i in range(n)], object)
            for _ in range(3):
                v = v[order]
                for i in range(1, n):
                    v[i] -= (a[i, :i] * v[:i]).sum()
                for i in range(n - 1, -1, -1):
                    v[i] = (v[i] - (a[i, i + 1:] * v[i + 1:]).sum()) / a[i, i]
                for other in found:
                    v = v - (v * other).sum() * other
                v = v / (v * v).sum().sqrt()
            found.append(v)
        return value, [[float(x) for x in v] for v in found]
