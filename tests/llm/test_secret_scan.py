"""Secret scanning tests. All keys and passwords are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, words
from tickerframe.llm import randomness

NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "INTERNATIONALIZATIONSUPPORT",
    "/usr/local/share/applications/editor",
    "maximum_number_of_retries_allowed",
    "how-to-bake-bread-in-10-easy-steps",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "zZ9zZ9zZ9zZ9zZ9zZ9zZ9zZ9zZ9zZ9",
    "-" * 60,
]


def key(seed, encoding, length):
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
@pytest.mark.parametrize(
    "statistic",
    [
        randomness.uniformity_z_score,
        randomness.runs_z_score,
        randomness.serial_correlation_z_score,
    ],
)
def test_z_scores_of_random_strings_have_zero_mean_and_unit_variance(
    encoding, statistic
):
    scores = [
        statistic(key(seed, encoding, 32), randomness.ENCODINGS[encoding])
        for seed in range(2000)
    ]
    assert abs(np.mean(scores)) < 0.08 and abs(np.std(scores) - 1) < 0.08
