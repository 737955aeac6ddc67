"""Reproducible full-batch gradient descent from a saved model, checkpointed so it can resume after a restart."""

from __future__ import annotations

import hashlib
import io
import operator

import numpy as np

from matinee.runtime.arrays import chunk_slices
from matinee.runtime.files import Folder
from matinee.towers.examples import ExampleBlock, ExampleBlocks, error_sums
from matinee.towers.network import TOWERS, TwoTowerModel, backward, forward

N_ERROR_SUMS = 3
EXAMPLES_PER_MICROBATCH = 1024
# Full-batch gradients need no mix of movies per block, so movies are assigned in large chunks to reduce vector copies.
UNMIXED_CHUNK = 2048


def run_gradient_descent(
    model: TwoTowerModel,
    blocks: ExampleBlocks,
    n_steps: int,
    learning_rate: float,
    folder: Folder,
) -> tuple[TwoTowerModel, list[tuple[int, int, float, float]]]:
    """Run full-batch gradient descent on the mean squared error, without dropout.

    Returns the final model and a history of (step, example count, MSE, MAE) from step 0. Each step is checkpointed
    in ``folder`` at full precision, and checkpoints for the same initial parameters and learning rate are reused.
    """
    run_id = hashlib.sha256(
        model.parameters.tobytes() + repr(learning_rate).encode()
    ).hexdigest()[:16]
    history, next_parameters = [], model.parameters
    for step_no in range(n_steps + 1):
        model = model.holding(next_parameters)
        filename = f"{run_id}-step-{step_no:06d}.npy"
        if folder.exists(filename):
            checkpoint = np.load(io.BytesIO(folder.read(filename)))
        else:
            checkpoint = _step(model, blocks, learning_rate)
            if checkpoint is None:
                break
            buffer = io.BytesIO()
            np.save(buffer, checkpoint)
            folder.publish(filename, buffer.getvalue())
        (n_examples, sum_sq_error, sum_abs_error), next_parameters = np.split(
            checkpoint, [N_ERROR_SUMS]
        )
        history.append(
            (
                step_no,
                int(n_examples),
                float(sum_sq_error / n_examples),
                float(sum_abs_error / n_examples),
            )
        )
    return model, history


def _step(
    model: TwoTowerModel, blocks: ExampleBlocks, learning_rate: float
) -> np.ndarray | None:
    """Return the current error sums concatenated with the updated parameters, or None if there are no examples."""
    aligned_model, source_indices = model.for_inputs(blocks.inputs)
    sums = blocks.reduce(aligned_model, gradient_sums, operator.add)
    if sums is None:
        return None
    errors, gradient = np.split(sums, [N_ERROR_SUMS])
    gradient = np.bincount(
        source_indices[source_indices >= 0],
        gradient[source_indices >= 0],
        len(model.parameters),
    )
    return np.r_[errors, model.parameters - learning_rate * gradient / errors[0]]


def gradient_sums(model: TwoTowerModel, block: ExampleBlock) -> np.ndarray:
    """Return the block's error sums concatenated with the gradient of its sum of squared errors.

    Examples are processed in micro-batches whose activations fit in the CPU cache. They are sorted by movie, so
    nearly every movie's wide feature vector appears in only one micro-batch.
    """
    return sum(
        _microbatch_sums(model, block, batch)
        for batch in chunk_slices(len(block.ratings), EXAMPLES_PER_MICROBATCH)
    )


def _microbatch_sums(
    model: TwoTowerModel, block: ExampleBlock, batch: slice
) -> np.ndarray:
    """Return the error sums and gradient for one micro-batch.

    Weights are fixed within a step, so consecutive examples of the same movie share one forward pass. In a large
    dataset users rarely repeat within a micro-batch, so deduplicating them would cost more than it saves.
    """
    movie_rows = block.rows["movie"][batch]
    starts = np.flatnonzero(np.diff(movie_rows, prepend=-1))
    (users, user_trace), (movies, movie_trace) = (
        forward(
            model.layers(tower), block.vectors[tower].take(rows, 0).astype(np.float64)
        )
        for tower, rows in zip(TOWERS, (block.rows["user"][batch], movie_rows[starts]))
    )
    movies = movies.repeat(np.diff(starts, append=len(movie_rows)), 0)
    errors = np.einsum("ij,ij->i", users, movies) - block.ratings[batch]
    gradient = model.holding(np.empty(len(model.parameters)))
    score_grads = 2 * errors[:, None]
    backward(
        model.layers("user"), user_trace, score_grads * movies, gradient.layers("user")
    )
    backward(
        model.layers("movie"),
        movie_trace,
        np.add.reduceat(score_grads * users, starts),
        gradient.layers("movie"),
    )
    return np.r_[error_sums(errors), gradient.parameters]
