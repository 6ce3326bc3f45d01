import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knotwork.llm.parcels import (
    MAX_FAN_OUT,
    ShuffleRouter,
    build_records,
    unpack_messages,
)
from knotwork.llm.passages import AnchorCountQuery

ROW_BYTES = 28


def make_bucket_queries(buckets: np.ndarray) -> np.ndarray:
    low_bits = np.random.default_rng(0).integers(2**32, size=len(buckets))
    return build_records(
        AnchorCountQuery.question,
        anchor=buckets << 32 | low_bits,
        segments=np.ones(len(buckets)),
    )


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(2, 60), st.data())
def test_routes_query_to_target_bucket(n_addresses, max_fan_out, data):
    router = ShuffleRouter.among(n_addresses, max_fan_out)
    address, bucket = (data.draw(st.integers(0, n_addresses - 1)) for _ in range(2))
    for hop in range(1, router.hops + 1):
        messages = router.send(address, make_bucket_queries(np.array([bucket])), hop)
        assert unpack_messages(messages, AnchorCountQuery.question)[
            "sender"
        ].tolist() == [address]
        address = messages["address"][0].as_py()
    assert address == bucket and router.fan_out <= max_fan_out


def test_shuffle_bytes_per_record_stay_stable_with_100x_blocks():
    shuffle_bytes = []
    for n_blocks in (250_000, 25_000_000):
        router = ShuffleRouter.among(n_blocks)
        messages = router.send(
            n_blocks - 1,
            make_bucket_queries(
                np.random.default_rng(1).integers(n_blocks, size=250_000)
            ),
        )
        assert router.hops == 2 and len(messages) <= MAX_FAN_OUT
        shuffle_bytes.append(messages["records"].nbytes + ROW_BYTES * len(messages))
    assert shuffle_bytes[1] < 1.5 * shuffle_bytes[0]


def test_rejects_max_fan_out_below_two():
    with pytest.raises(ValueError, match="max_fan_out"):
        ShuffleRouter.among(10, 1)
