"""The recurrent classifier's arithmetic on NumPy arrays.

This is the per-batch kernel that Spark tasks run inside Arrow-batched
pandas functions: a one-layer recurrent network with ``units`` cells whose
gates are laid out input, forget, candidate, output, with ReLU in place of
tanh, over ``steps`` steps of one feature, followed by a softmax layer.

Weights are a dict of float64 arrays named as in the saved model table:
``kernel`` (1, 4u), ``recurrent_kernel`` (u, 4u), ``bias`` (1, 4u),
``dense_kernel`` (u, k) and ``dense_bias`` (1, k).
"""

from __future__ import annotations

import math

import numpy as np

TENSORS = ("kernel", "recurrent_kernel", "bias", "dense_kernel", "dense_bias")


def tensor_shapes(units: int, n_classes: int = 2) -> dict[str, tuple[int, int]]:
    return {
        "kernel": (1, 4 * units),
        "recurrent_kernel": (units, 4 * units),
        "bias": (1, 4 * units),
        "dense_kernel": (units, n_classes),
        "dense_bias": (1, n_classes),
    }


def weight_count(units: int, n_classes: int = 2) -> int:
    return sum(a * b for a, b in tensor_shapes(units, n_classes).values())


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * z) + 1.0)


def _sigmoid_in_place(z: np.ndarray) -> None:
    """1 / (1 + exp(-z)), for which NumPy needs half the time of a tanh."""
    np.negative(z, out=z)
    with np.errstate(over="ignore"):  # 1 / (1 + inf) is the 0 wanted
        np.exp(z, out=z)
    z += 1.0
    np.reciprocal(z, out=z)


def _softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def forward(weights: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Class probabilities (n, k) for inputs ``x`` of shape (n, steps)."""
    kernel = weights["kernel"][0]
    rec = weights["recurrent_kernel"]
    bias = weights["bias"][0]
    units = rec.shape[0]
    n, steps = x.shape
    h = np.zeros((n, units))
    c = np.zeros((n, units))
    for t in range(steps):
        z = x[:, t : t + 1] * kernel + h @ rec + bias
        i = _sigmoid(z[:, :units])
        f = _sigmoid(z[:, units : 2 * units])
        g = np.maximum(z[:, 2 * units : 3 * units], 0.0)
        o = _sigmoid(z[:, 3 * units :])
        c = f * c + i * g
        h = o * np.maximum(c, 0.0)
    return _softmax(h @ weights["dense_kernel"] + weights["dense_bias"][0])


def merge_equal_rows(x: np.ndarray, y: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different row of ``x`` once, with the sum of its rows of ``y``.

    Rows of ``x`` are equal if their numbers in ``groups`` are.
    """
    _, first, member = np.unique(groups, return_index=True, return_inverse=True)
    sums = np.zeros((len(first), y.shape[1]))
    np.add.at(sums, member, y)
    return x[first], sums


def loss_and_gradient(weights: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray):
    """Mean categorical cross-entropy over the batch and its gradient.

    A row of ``y`` is the one-hot class of a row of ``x``, or the sum of those of
    several customers with equal rows.
    """
    rec = weights["recurrent_kernel"]
    units = rec.shape[0]
    n, steps = x.shape
    # One product a step covers state, input and bias.
    joined = np.concatenate([rec, weights["kernel"], weights["bias"]])
    inputs = np.zeros((steps + 1, n, units + 2))
    inputs[:steps, :, units] = x.T
    inputs[:, :, units + 1] = 1.0
    gates = np.empty((steps, n, 4 * units))
    i, f, g, o = (gates[:, :, k * units : (k + 1) * units] for k in range(4))
    cells = np.zeros((steps + 1, n, units))
    for t in range(steps):
        z = np.matmul(inputs[t], joined, out=gates[t])
        _sigmoid_in_place(z[:, : 2 * units])
        _sigmoid_in_place(z[:, 3 * units :])
        np.maximum(g[t], 0.0, out=g[t])
        c = np.multiply(f[t], cells[t], out=cells[t + 1])
        c += i[t] * g[t]
        # The cell is a sum of products of numbers from 0 on, so its ReLU changes nothing.
        np.multiply(o[t], c, out=inputs[t + 1, :, :units])
    h = inputs[steps, :, :units]
    p = _softmax(h @ weights["dense_kernel"] + weights["dense_bias"][0])
    members = y.sum(axis=1, keepdims=True)
    total = members.sum()
    loss = float(-np.sum(y * np.log(np.clip(p, 1e-300, None))) / total)

    dlogits = (p * members - y) / total
    # The slope of every gate: by the cell for the first three, by the state for the last.
    dz = np.empty_like(gates)
    slopes = dz.reshape(steps, n, 4, units)
    np.multiply(g, i * (1 - i), out=slopes[:, :, 0])
    np.multiply(cells[:steps], f * (1 - f), out=slopes[:, :, 1])
    np.multiply(i, g > 0, out=slopes[:, :, 2])
    np.multiply(cells[1:], o * (1 - o), out=slopes[:, :, 3])
    through = o * (cells[1:] > 0)
    dh = dlogits @ weights["dense_kernel"].T
    dc = np.zeros((n, units))
    for t in range(steps - 1, -1, -1):
        dc += dh * through[t]
        slopes[t, :, :3] *= dc[:, None]
        slopes[t, :, 3] *= dh
        if t:
            dh = dz[t] @ rec.T
            dc *= f[t]
    djoined = inputs[:steps].reshape(steps * n, -1).T @ dz.reshape(steps * n, -1)
    return loss, {
        "kernel": djoined[units : units + 1],
        "recurrent_kernel": djoined[:units],
        "bias": djoined[units + 1 :],
        "dense_kernel": h.T @ dlogits,
        "dense_bias": dlogits.sum(axis=0, keepdims=True),
    }


def initial_weights(units: int, n_classes: int = 2, seed: int = 7) -> dict[str, np.ndarray]:
    """Glorot-uniform input and output kernels, an orthogonal recurrent kernel,
    zero biases except 1 on the forget gate."""
    rng = np.random.default_rng(seed)

    def glorot(fan_in: int, fan_out: int) -> np.ndarray:
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        return rng.uniform(-limit, limit, size=(fan_in, fan_out))

    a = rng.normal(size=(4 * units, units))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    bias = np.zeros((1, 4 * units))
    bias[0, units : 2 * units] = 1.0
    return {
        "kernel": glorot(1, 4 * units),
        "recurrent_kernel": q.T.copy(),
        "bias": bias,
        "dense_kernel": glorot(units, n_classes),
        "dense_bias": np.zeros((1, n_classes)),
    }


def flatten(tensors: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([tensors[name].ravel() for name in TENSORS])


def unflatten(flat: np.ndarray, units: int, n_classes: int = 2) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, (a, b) in tensor_shapes(units, n_classes).items():
        out[name] = np.asarray(flat[pos : pos + a * b], dtype=np.float64).reshape(a, b)
        pos += a * b
    return out


def adam_pass(
    flat: np.ndarray,
    m: np.ndarray,
    v: np.ndarray,
    step: int,
    x: np.ndarray,
    y: np.ndarray,
    units: int,
    n_classes: int,
    rate: float,
    batch_size: int,
    beta_1: float,
    beta_2: float,
    epsilon: float,
    clip_norm: float | None,
):
    """One pass over ``x`` in order, one Adam update per batch.

    Customers with short histories often have equal rows.  Within a batch, equal
    rows go through the network once, which gives the same gradient.

    Returns the new flat weights, moment estimates, step counter and the mean
    batch loss.
    """
    w, m, v = flat.copy(), m.copy(), v.copy()
    losses = []
    groups = np.unique(x, axis=0, return_inverse=True)[1].ravel()
    for start in range(0, len(x), batch_size):
        batch = slice(start, start + batch_size)
        xb, yb = merge_equal_rows(x[batch], y[batch], groups[batch])
        loss, grads = loss_and_gradient(unflatten(w, units, n_classes), xb, yb)
        g = flatten(grads)
        if clip_norm is not None:
            norm = float(np.sqrt(np.sum(g * g)))
            if norm > clip_norm:
                g = g * (clip_norm / norm)
        step += 1
        m = beta_1 * m + (1 - beta_1) * g
        v = beta_2 * v + (1 - beta_2) * g * g
        lr_t = rate * math.sqrt(1 - beta_2**step) / (1 - beta_1**step)
        w = w - lr_t * m / (np.sqrt(v) + epsilon)
        losses.append(loss)
    return w, m, v, step, float(np.mean(losses)) if losses else 0.0
