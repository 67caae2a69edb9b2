"""The networks do no work that nothing uses."""

import numpy as np
import pytest

from gatelens.models.networks import DenseNetwork, RecurrentNetwork


@pytest.mark.parametrize("network", [DenseNetwork, RecurrentNetwork])
def test_windows_get_no_gradient_and_an_embedding_needs_no_decoder(network):
    rng = np.random.default_rng(11)
    weights = network.initial(steps=5, width=3, embedding=2, random=rng)
    batch = rng.normal(size=(4, 15))
    run = network.run(weights, batch)
    found = {}
    gradient = batch
    for backward in reversed(run.way_back):
        gradient = backward(gradient, found)
    assert gradient.size == 0 and set(found) == set(weights)
    assert np.array_equal(
        network.encode(weights | {"decoder": None}, batch, []), run.embedding
    )
