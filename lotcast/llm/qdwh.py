"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - shift * I`` is +1 on the eigenvectors above the shift and -1 on those below. This gives a
projector onto each invariant subspace. In a basis of the two subspaces, ``A`` decouples into two smaller blocks, which
are split recursively. The polar factor is computed with the QR-based dynamically weighted Halley (QDWH) iteration.
"""

import numpy as np

_EPSILON = np.finfo(float).eps

# A singular value as small as machine epsilon converges to 1 in six iterations. The seventh refines the result.
_HALLEY_STEPS = 7

# Up to this weight c, I + c X'X is well conditioned enough that a direct solve is as accurate as QR, and cheaper.
_QR_WEIGHT_THRESHOLD = 100

# A shift fails only if it is extremely close to an eigenvalue, so retries are rare.
_MAX_SHIFT_ATTEMPTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal polar factor of a nonsingular square matrix."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    sigma_min = _EPSILON
    for _ in range(_HALLEY_STEPS):
        a, b, c = _compute_halley_weights(sigma_min)
        if c > _QR_WEIGHT_THRESHOLD:
            q_upper, q_lower = np.split(
                np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q, 2
            )
            correction = q_upper @ q_lower.T / np.sqrt(c)
        else:
            correction = np.linalg.solve(
                np.eye(size) + c * factor.T @ factor, factor.T
            ).T
        factor = b / c * factor + (a - b / c) * correction
        sigma_min = min(
            sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2), 1.0
        )
    return factor


def compute_eigenpairs(
    matrix: np.ndarray, top_k: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. If ``top_k`` is set, only that many pairs are returned. The
    upper part of the spectrum is split first, so blocks below the requested eigenvalues are never split.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    tolerance = 10 * size * _EPSILON * np.linalg.norm(matrix)
    values, vectors, blocks = (
        [np.zeros(0)],
        [np.zeros((size, 0))],
        [(matrix, np.eye(size))],
    )
    while blocks and (top_k is None or sum(map(len, values)) < top_k):
        block, basis = blocks.pop()
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values.append(block.diagonal())
            vectors.append(basis)
        else:
            blocks += [
                (q.T @ block @ q, basis @ q)
                for q in _split_invariant_subspaces(block, tolerance, rng)
            ]
    values, vectors = np.concatenate(values), np.hstack(vectors)
    vectors *= [np.sign(vector[abs(vector).argmax()]) for vector in vectors.T]
    order = np.argsort(-values, kind="stable")[:top_k]
    return values[order], vectors[:, order]


def _compute_halley_weights(sigma_min: float) -> tuple[float, float, float]:
    """Return the weights for which ``x (a + b x**2) / (1 + c x**2)`` maps [``sigma_min``, 1] closest to 1."""
    gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
    root = np.sqrt(1 + gamma)
    a = (
        root
        + np.sqrt(8 - 4 * gamma + 8 * (2 - sigma_min**2) / (sigma_min**2 * root)) / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases for the invariant subspaces below and above a shift near the mean eigenvalue."""
    size, identity = len(block), np.eye(len(block))
    centred = (block + block.T) / 2 - block.diagonal().mean() * identity
    # The extreme eigenvalues are at least this far from the mean, so a smaller shift leaves neither subspace empty.
    shift_bound = np.linalg.norm(centred) / size
    for shift in rng.uniform(-shift_bound / 2, shift_bound / 2, _MAX_SHIFT_ATTEMPTS):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        initial_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
        upper_basis, lower_basis = np.hsplit(
            np.linalg.qr(projector @ initial_basis, mode="complete").Q, [rank]
        )
        if (
            0 < rank < size
            and np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance
        ):
            return [lower_basis, upper_basis]
    raise ArithmeticError(
        "No shift splits the matrix; it has to be symmetric and finite."
    )
