"""Brute-force reference implementations used to verify forecasting results in tests."""

from collections import Counter, defaultdict

import numpy as np

from tests.support import sql_rows


def series(data_dir: str, *keys: str) -> dict[tuple, tuple[int, list[int]]]:
    """Return each key's first slot and its zero-filled counts from that slot to the last slot across all series."""
    counts = defaultdict(Counter)
    columns = ", ".join([*keys, "epoch_us(event_time) // 300000000"])
    for row in sql_rows(f"SELECT {columns} FROM accepted_orders", data_dir):
        if None not in row.values():
            *key, slot = row.values()
            counts[tuple(key)][slot] += 1
    last_slot = max((max(slots) for slots in counts.values()), default=0)
    return {
        key: (min(slots), [slots[slot] for slot in range(min(slots), last_slot + 1)])
        for key, slots in counts.items()
    }


def build_samples(counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix, with a leading intercept column, and the targets."""
    windows = np.array(
        [[1, *counts[start : start + 9]] for start in range(len(counts) - 8)], float
    ).reshape(-1, 10)
    return windows[:, :7], windows[:, 7:]


def fit_least_squares(design: np.ndarray, targets: np.ndarray) -> np.ndarray | None:
    if len(design) < 7 or np.linalg.matrix_rank(design) < 7:
        return None
    return np.linalg.lstsq(design, targets)[0]


def fit_ridge(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(
        np.vstack([design, np.eye(7)[1:]]), np.vstack([targets, np.zeros((6, 3))])
    )[0]


def lstm_forward(parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Run the LSTM forward pass, computing every time step for every input."""
    head_weights = parameters[:195].reshape(65, 3)
    lstm_weights = parameters[195:].reshape(4, 66, 64)
    hidden = np.zeros((len(inputs), 64))
    cell = np.zeros((len(inputs), 64))
    ones = np.ones(len(inputs))
    for step_input in inputs.T:
        *gates, candidate = np.column_stack([hidden, step_input, ones]) @ lstm_weights
        input_gate, forget_gate, output_gate = 1 / (1 + np.exp(-np.array(gates)))
        cell = forget_gate * cell + input_gate * np.tanh(candidate)
        hidden = output_gate * np.tanh(cell)
    return np.column_stack([hidden, ones]) @ head_weights
