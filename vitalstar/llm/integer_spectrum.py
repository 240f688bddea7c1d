"""Leading eigenvalues and eigenvectors of an exact integer matrix, by its characteristic polynomial.

The polynomial's coefficients are found modulo many primes and put together by
the Chinese remainder theorem, so nothing is rounded.  As a scatter matrix has
real roots only, Descartes' rule counts the roots above any point exactly; that
separates them, repeated ones included.  Eigenvectors come from inverse
iteration in long decimals, so close eigenvalues don't blur them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, islice
from math import log2, prod

import numpy as np

#: Bits to which roots are found, counted from the trace's first bit, and the digits that inverse iteration keeps.
ROOT_BITS, DIGITS = 224, 90
#: Matrix entries, over all primes, that are reduced at once.
ENTRIES = 1 << 20


def primes_below(limit: int) -> Iterator[int]:
    """Primes below ``limit`` (at most 2^31), the largest first."""
    def passes(n: int, base: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        x = pow(base, odd, n)
        return x in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1))

    # These four bases decide every number below 3.2 billion.
    return (n for n in range(limit - 1, 7, -1) if n % 2 and all(passes(n, b) for b in (2, 3, 5, 7)))


def primes_needed(matrix: np.ndarray) -> list[int]:
    """Enough primes to tell the coefficients apart: each is at most (1 + trace / size) ^ size."""
    size = len(matrix)
    bits = size * (log2(1 + int(np.trace(matrix)) // size + 1)) + 2
    return list(islice(primes_below(1 << 31), int(bits / 30.9) + 1))


def _power(base: np.ndarray, exponent: np.ndarray, primes: np.ndarray) -> np.ndarray:
    result, base, exponent = np.ones_like(base), base.copy(), exponent.copy()
    while exponent.any():
        result = np.where(exponent & 1, result * base % primes, result)
        base = base * base % primes
        exponent >>= 1
    return result


def polynomials_modulo(matrix: np.ndarray, primes: Sequence[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, highest power first, by reduction to Hessenberg form."""
    size = len(matrix)
    step = max(1, ENTRIES // max(1, size * size))
    if len(primes) > step:
        parts = [polynomials_modulo(matrix, primes[i:i + step]) for i in range(0, len(primes), step)]
        return np.concatenate(parts)
    p = np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each, wide = np.arange(len(p)), p[:, None, None]
    for c in range(size - 2):
        row = c + 1 + np.argmax(h[:, c + 1:, c] != 0, axis=1)
        h[each, row], h[:, c + 1] = h[:, c + 1].copy(), h[each, row].copy()
        h[each, :, row], h[:, :, c + 1] = h[:, :, c + 1].copy(), h[each, :, row].copy()
        # A column of zeros below has nothing to clear; its factors are zero.
        factor = h[:, c + 2:, c] * _power(h[:, c + 1, c], p - 2, p)[:, None] % p[:, None]
        h[:, c + 2:] = (h[:, c + 2:] - factor[:, :, None] * h[:, None, c + 1] % wide) % wide
        h[:, :, c + 1] = (h[:, :, c + 1] + (h[:, :, c + 2:] * factor[:, None] % wide).sum(axis=2)) % p[:, None]
    # leading[k] is the polynomial of the first k rows and columns, lowest power first.
    leading = np.zeros((size + 1, len(p), size + 1), np.int64)
    leading[0, :, 0] = 1
    for k in range(size):
        now = np.roll(leading[k], 1, axis=1)
        below = np.ones_like(p)
        for i in range(k, -1, -1):
            now = (now - (h[:, i, k] * below % p)[:, None] * leading[i] % p[:, None]) % p[:, None]
            if i:
                below = below * h[:, i, i - 1] % p
        leading[k + 1] = now
    return leading[size][:, ::-1]


def combine(residues: np.ndarray, primes: Sequence[int]) -> list[int]:
    """Coefficients from their residues; those of a scatter matrix change sign from one to the next."""
    whole = prod(primes)
    weights = [whole // p * pow(whole // p, -1, p) for p in primes]
    signs = [(-1) ** i for i in range(residues.shape[1])]
    return [s * (sum(w * s * int(r) for w, r in zip(weights, column)) % whole) for s, column in zip(signs, residues.T)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed the point, each as often as it repeats; all roots must be real."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        moved[:end] = accumulate(moved[:end], lambda total, c: total * point + c)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, repeated ones as often as they repeat, each just below its true value."""
    trace = -polynomial[1] if len(polynomial) > 1 else 0
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * i for i, c in enumerate(polynomial)]
    above = {0: roots_above(scaled, 0), (trace << shift) + 1: 0}
    roots = []
    for k in range(1, min(count, above[0]) + 1):
        low = max(x for x, n in above.items() if n >= k)
        high = min(x for x, n in above.items() if n < k)
        while high - low > 1 and above[low] - above[high] > 1:
            middle = (low + high) // 2
            above[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= k else (low, middle)
        # One root is left between the two, so the polynomial's sign tells its side.
        rising = (-1) ** above[high]
        while high - low > 1:
            middle = (low + high) // 2
            value = 0
            for c in scaled:
                value = value * middle + c
            low, high = (low, middle) if value * rising >= 0 else (middle, high)
        roots.append(Fraction(2 * low + 1, 2 << shift))
    return roots


def _solver(matrix: np.ndarray):
    """Gaussian elimination with row exchange; gives a function that solves for a right-hand side."""
    a, order = matrix.copy(), np.arange(len(matrix))
    tiny = max(abs(a).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(len(a)):
        best = k + int(np.argmax(abs(a[k:, k])))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        if not a[k, k]:
            a[k, k] = tiny
        a[k + 1:, k] = a[k + 1:, k] / a[k, k]
        a[k + 1:, k + 1:] -= np.multiply.outer(a[k + 1:, k], a[k, k + 1:])

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for k in range(1, len(x)):
            x[k] -= a[k, :k] @ x[:k]
        for k in range(len(x) - 1, -1, -1):
            x[k] = (x[k] - a[k, k + 1:] @ x[k + 1:] if k + 1 < len(x) else x[k]) / a[k, k]
        return x

    return solve


def eigenvectors(matrix: np.ndarray, values: Sequence[Fraction]) -> np.ndarray:
    """A unit vector per eigenvalue, as rows, orthogonal to those before it; its largest entry is positive."""
    found: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object).reshape(matrix.shape)
        for k, value in enumerate(values):
            moved = exact.copy()
            np.fill_diagonal(moved, exact.diagonal() - Decimal(value.numerator) / Decimal(value.denominator))
            solve = _solver(moved)
            vector = np.array([Decimal((7919 * (i + 1) * (k + 1)) % 1009 + 1) for i in range(len(matrix))], object)
            for _ in range(4):
                vector = solve(vector)
                vector = vector / max(abs(vector))
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector if vector[int(np.argmax(abs(vector)))] > 0 else -vector)
    return np.array(found, dtype=float).reshape(len(found), len(matrix))
